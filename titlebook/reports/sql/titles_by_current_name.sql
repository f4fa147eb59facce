WITH RECURSIVE moves AS (SELECT * FROM team_aliases WHERE old_name <> new_name),
walks (origin, name, visited) AS (
    SELECT old_name, old_name, [old_name] FROM team_aliases
    UNION ALL
    SELECT origin, new_name, list_append(visited, new_name)
    FROM walks
    JOIN moves ON name = old_name
    WHERE NOT list_contains(visited, new_name)
),
ends AS (SELECT * FROM walks WHERE name NOT IN (SELECT old_name FROM moves))
SELECT
    coalesce(name, champion) AS champion,
    CASE WHEN season >= 1970 THEN conference END AS conference,
    count(*) AS titles
FROM finals
LEFT JOIN ends ON champion = origin
LEFT JOIN listings ON coalesce(name, champion) = team
WHERE champion IS NOT NULL
GROUP BY 1, 2
