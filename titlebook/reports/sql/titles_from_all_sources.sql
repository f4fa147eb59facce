SELECT
    champion,
    conference,
    count(*) FILTER (origin = 'finals') AS from_finals,
    count(*) FILTER (origin = 'raw') AS from_raw,
    count(*) FILTER (origin = 'archive') AS from_archive,
    count(*) AS titles
FROM (
    SELECT 'finals' AS origin, champion, conference FROM cleaned_finals WHERE champion IS NOT NULL
    UNION ALL
    SELECT 'raw', champion, conference FROM cleaned_raw
    UNION ALL
    SELECT 'archive', champion, conference FROM archive
)
GROUP BY champion, conference
