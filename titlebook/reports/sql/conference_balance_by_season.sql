SELECT
    *,
    east / nullif(east + west, 0) AS east_share,
    (sum(east - west) OVER (ORDER BY season))::BIGINT AS east_lead
FROM (
    SELECT
        season,
        count(*) FILTER (conference = 'E') AS east,
        count(*) FILTER (conference = 'W') AS west,
        count(*) FILTER (conference IS NULL) AS unlisted
    FROM cleaned_finals
    WHERE champion IS NOT NULL AND season >= 1970
    GROUP BY season
)
