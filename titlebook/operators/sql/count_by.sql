SELECT champion, conference, titles
FROM archive_titles
