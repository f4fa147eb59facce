SELECT *
FROM (
    SELECT
        a.line_id,
        a.champion AS old_champion,
        coalesce(won.new_name, a.champion) AS champion,
        a.runner_up AS old_runner_up,
        coalesce(lost.new_name, a.runner_up) AS runner_up,
        a.conference AS old_conference,
        CASE WHEN a.season >= 1970 THEN l.conference END AS conference
    FROM archive a
    LEFT JOIN team_aliases won ON a.champion = won.old_name
    LEFT JOIN team_aliases lost ON a.runner_up = lost.old_name
    LEFT JOIN listings l ON coalesce(won.new_name, a.champion) = l.team
)
WHERE champion <> old_champion
    OR runner_up <> old_runner_up
    OR conference IS DISTINCT FROM old_conference
