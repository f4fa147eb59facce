SELECT champion, conference, sum(titles)::BIGINT AS titles
FROM (
    SELECT champion, conference, titles FROM archive_titles
    UNION ALL
    SELECT champion, conference, titles FROM delivered_records WHERE is_valid
)
GROUP BY champion, conference
