SELECT
    feed_id,
    count(*) AS lines,
    count(*) FILTER (NOT is_valid) AS malformed,
    count(*) FILTER (is_valid AND season < 1970) AS early,
    count(*) FILTER (is_valid AND season >= 1970 AND conference = 'E') AS east,
    count(*) FILTER (is_valid AND season >= 1970 AND conference = 'W') AS west,
    count(*) FILTER (is_valid AND season >= 1970 AND conference IS NULL) AS unlisted,
    count(*) FILTER (is_valid AND old_name <> new_name) AS renamed
FROM raw_fields
LEFT JOIN team_aliases ON fields[3] = old_name
LEFT JOIN listings ON coalesce(new_name, fields[3]) = team
GROUP BY feed_id
