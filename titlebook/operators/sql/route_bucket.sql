SELECT line_id, conference, CASE conference WHEN 'E' THEN 0 WHEN 'W' THEN 1 ELSE 2 END AS bucket
FROM archive
