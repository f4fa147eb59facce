SELECT
    least(champion, runner_up) AS team_a,
    greatest(champion, runner_up) AS team_b,
    count(*) AS meetings,
    count(*) FILTER (champion < runner_up) AS wins_a,
    count(*) FILTER (champion > runner_up) AS wins_b,
    max(season) AS last_season
FROM renamed_finals
WHERE champion <> runner_up
GROUP BY team_a, team_b
