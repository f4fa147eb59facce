SELECT champion, conference, count(*) AS titles
FROM latest_reports
GROUP BY champion, conference
