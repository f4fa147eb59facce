SELECT
    league_id,
    season,
    count(*) AS reports,
    count(DISTINCT champion) AS champions,
    arg_min(champion, result_id) AS first_champion,
    arg_max(champion, result_id) AS last_champion
FROM renamed_finals
WHERE season IS NOT NULL AND champion IS NOT NULL
GROUP BY league_id, season
HAVING champions > 1
