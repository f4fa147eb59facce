SELECT line_id, (generate_subscripts(fields, 1) - 1)::INT AS position, unnest(fields) AS field
FROM archive_fields
