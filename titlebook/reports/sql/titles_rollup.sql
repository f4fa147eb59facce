SELECT *, titles / (SELECT nullif(count(champion), 0) FROM finals) AS share
FROM (
    SELECT 'team' AS level, area, champion, titles FROM area_titles
    UNION ALL
    SELECT 'area', area, NULL, sum(titles)::BIGINT FROM area_titles GROUP BY area
    UNION ALL
    SELECT 'all', NULL, NULL, coalesce(sum(titles), 0)::BIGINT FROM area_titles
)
