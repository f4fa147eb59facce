SELECT
    champion,
    count(*) AS titles,
    count(DISTINCT league_id) AS leagues,
    min(season) AS first_season,
    max(season) AS last_season
FROM renamed_finals
WHERE season >= 1970
    AND champion IS NOT NULL
    AND champion NOT IN (SELECT team FROM conference_members)
GROUP BY champion
