SELECT
    mvp,
    sum(times)::BIGINT AS awards,
    count(champion) AS teams,
    first(champion ORDER BY times DESC, champion) FILTER (champion IS NOT NULL) AS main_team
FROM (SELECT mvp, champion, count(*) AS times FROM renamed_finals WHERE mvp <> '' GROUP BY ALL)
GROUP BY mvp
