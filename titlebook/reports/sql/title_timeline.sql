SELECT
    champion,
    season,
    count(*) AS titles,
    (sum(count(*)) OVER career)::BIGINT AS titles_to_date,
    season::BIGINT - lag(season) OVER career - 1 AS drought
FROM renamed_finals
WHERE champion IS NOT NULL AND season IS NOT NULL
GROUP BY champion, season
WINDOW career AS (PARTITION BY champion ORDER BY season)
