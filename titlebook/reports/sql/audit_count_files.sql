WITH checked AS (
    SELECT
        file_id,
        is_valid,
        CASE conference
            WHEN 'E' THEN file_name IN ('part-r-00000', 'areaEast.txt')
            WHEN 'W' THEN file_name IN ('part-r-00001', 'areaWest.txt')
            ELSE file_name IN ('part-r-00002', 'noArea.txt')
        END AS belongs,
        count_key <= lag(count_key) OVER (PARTITION BY file_id, is_valid ORDER BY record_no)
            AS unsorted
    FROM delivered_records
)
SELECT
    file_id,
    count(*) FILTER (is_valid) AS records,
    count(*) FILTER (NOT is_valid) AS malformed,
    count(*) FILTER (is_valid AND NOT belongs) AS misrouted,
    count(*) FILTER (is_valid AND unsorted) AS out_of_order
FROM (SELECT DISTINCT file_id FROM count_files)
LEFT JOIN checked USING (file_id)
GROUP BY file_id
