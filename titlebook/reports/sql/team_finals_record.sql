SELECT
    team,
    count(*) FILTER (won) AS titles,
    count(*) FILTER (NOT won) AS losses,
    count(*) FILTER (won AND season < 1970) AS titles_before,
    count(*) FILTER (won AND season >= 1970) AS titles_since,
    count(*) FILTER (won) / count(*) AS win_rate
FROM (
    SELECT champion AS team, season, true AS won FROM renamed_finals
    UNION ALL
    SELECT runner_up, season, false FROM renamed_finals
)
WHERE team IS NOT NULL
GROUP BY team
