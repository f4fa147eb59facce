SELECT
    league_id,
    season + 1 AS gap_start,
    next_season - 1 AS gap_end,
    next_season::BIGINT - season - 1 AS missing
FROM (
    SELECT *, lead(season) OVER (PARTITION BY league_id ORDER BY season) AS next_season
    FROM (SELECT DISTINCT league_id, season FROM finals WHERE season IS NOT NULL)
)
WHERE next_season::BIGINT - season > 1
