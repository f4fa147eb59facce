SELECT
    line_id,
    feed_id,
    line,
    CASE
        WHEN line = '' THEN 'blank'
        WHEN len(fields) < 5 THEN 'too_few_fields'
        WHEN len(fields) > 6 THEN 'too_many_fields'
        ELSE 'bad_season'
    END AS reason
FROM raw_fields
WHERE NOT is_valid
