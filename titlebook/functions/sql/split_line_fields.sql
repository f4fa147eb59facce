SELECT
    line_id,
    len(fields)::INT AS field_count,
    season,
    fields[3] AS champion,
    CASE WHEN len(fields) = 7 THEN fields[7] END AS tag
FROM archive_fields
