WITH marked AS (
    SELECT
        *,
        (lag(champion) OVER history = champion AND lag(season) OVER history = season::BIGINT - 1)
            IS NOT TRUE AS starts
    FROM latest_reports
    WINDOW history AS (PARTITION BY league_id ORDER BY season)
),
runs AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY league_id ORDER BY season) AS run FROM marked
)
SELECT
    league_id, min(season) AS first_season, max(season) AS last_season, champion, count(*) AS titles
FROM runs
GROUP BY league_id, run, champion
HAVING count(*) >= 2
