SELECT
    champion,
    conference,
    sum(earlier)::BIGINT AS titles_before,
    sum(later)::BIGINT AS titles_after,
    sum(later - earlier)::BIGINT AS delta
FROM (
    SELECT champion, conference, 1 AS earlier, 0 AS later
    FROM cleaned_finals
    WHERE champion IS NOT NULL
    UNION ALL
    SELECT champion, conference, 0, titles FROM corrected_titles
)
GROUP BY champion, conference
HAVING delta <> 0
