SELECT result_id, champion, conference
FROM finals
LEFT JOIN (
    SELECT team, first(conference ORDER BY priority, conference) AS conference
    FROM conference_members
    GROUP BY team
) ON champion = team
