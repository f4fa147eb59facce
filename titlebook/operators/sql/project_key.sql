SELECT champion, conference, 1::BIGINT AS titles
FROM archive
