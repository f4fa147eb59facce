WITH RECURSIVE links (node, neighbour) AS (
    SELECT DISTINCT unnest([champion, runner_up]), unnest([runner_up, champion])
    FROM renamed_finals
    WHERE champion <> runner_up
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
SELECT node AS team, group_name, group_size
FROM grouped
