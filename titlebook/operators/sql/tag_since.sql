SELECT result_id, season, champion, CASE WHEN season >= 1970 THEN conference END AS conference
FROM finals
LEFT JOIN listings ON champion = team
