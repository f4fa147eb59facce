WITH renamed AS (
    SELECT
        o_orderdate,
        CASE n_name
            WHEN 'NATION_20' THEN 'NATION_0'
            WHEN 'NATION_21' THEN 'NATION_0'
            WHEN 'NATION_22' THEN 'NATION_23'
            WHEN 'NATION_23' THEN 'NATION_2'
            WHEN 'NATION_24' THEN 'NATION_4'
            ELSE n_name
        END AS entity
    FROM orders
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    WHERE n_name IS NOT NULL
),
listed AS (SELECT * FROM nation WHERE n_nationkey < 20),
tagged AS (
    SELECT
        entity,
        CASE
            WHEN o_orderdate IS NULL OR year(o_orderdate) < 1997 THEN NULL
            WHEN entity IN (SELECT n_name FROM listed WHERE n_regionkey IN (0, 1)) THEN 'E'
            WHEN entity IN (
                SELECT n_name FROM listed WHERE n_regionkey IN (2, 3) OR n_name = 'NATION_1'
            ) THEN 'W'
        END AS tag
    FROM renamed
)
SELECT
    entity,
    tag,
    count(*) AS records,
    CASE tag WHEN 'E' THEN 0 WHEN 'W' THEN 1 ELSE 2 END AS bucket
FROM tagged
GROUP BY entity, tag
