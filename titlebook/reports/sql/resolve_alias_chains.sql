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
SELECT old_name, name AS current_name, (len(visited) - 1)::INT AS hops, name IS NULL AS cyclic
FROM team_aliases
LEFT JOIN ends ON old_name = origin
