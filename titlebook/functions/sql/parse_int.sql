SELECT fields[1] AS spelling, count(*) AS lines, season
FROM raw_fields
GROUP BY ALL
