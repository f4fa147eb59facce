SELECT result_id, row_number() OVER in_order AS version, correction_id, issued_at AS valid_from,
       lead(issued_at) OVER in_order AS valid_to, withdrawn,
       CASE WHEN NOT withdrawn THEN COLUMNS(
           '^(league_id|season|dates|champion|score|runner_up|mvp)$') END AS '\1'
FROM (
    SELECT *, false AS withdrawn FROM finals
    UNION ALL BY NAME
    SELECT DISTINCT * FROM result_corrections
)
WINDOW in_order AS (PARTITION BY result_id ORDER BY issued_at NULLS FIRST, correction_id)
