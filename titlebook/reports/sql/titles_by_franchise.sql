WITH RECURSIVE links (node, neighbour) AS (
    SELECT old_name, new_name FROM team_aliases
    UNION ALL
    SELECT new_name, old_name FROM team_aliases
),
reached (node, origin) AS (
    SELECT node, node FROM links GROUP BY node HAVING node <= min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (node) WHERE neighbour > origin
),
grouped AS (
    SELECT node, min(origin) AS group_name, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached
    GROUP BY node
)
SELECT
    coalesce(group_name, champion) AS franchise,
    coalesce(group_size, 1) AS names,
    count(*) AS titles
FROM finals
LEFT JOIN grouped ON champion = node
WHERE champion IS NOT NULL
GROUP BY ALL
