SELECT
    count_key,
    bucket,
    row_number() OVER (PARTITION BY bucket ORDER BY count_key) AS position,
    titles
FROM archive_titles
