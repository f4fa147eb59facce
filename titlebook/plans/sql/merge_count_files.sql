SELECT
    champion,
    conference,
    sum(titles)::BIGINT AS titles,
    CASE conference WHEN 'E' THEN 0 WHEN 'W' THEN 1 ELSE 2 END AS bucket
FROM delivered_records
WHERE is_valid
GROUP BY champion, conference
