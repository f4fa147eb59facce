SELECT
    line_id,
    fields[3] AS champion,
    fields[5] AS runner_up,
    CASE WHEN len(fields) = 6 THEN fields[6] END AS mvp
FROM raw_fields
