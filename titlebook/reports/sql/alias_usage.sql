SELECT
    old_name,
    new_name,
    count(*) FILTER (won) AS as_champion,
    count(*) FILTER (NOT won) AS as_runner_up,
    min(season) AS first_season,
    max(season) AS last_season
FROM team_aliases
LEFT JOIN (
    SELECT champion AS team, season, true AS won FROM finals
    UNION ALL
    SELECT runner_up, season, false FROM finals
) ON old_name = team
GROUP BY old_name, new_name
