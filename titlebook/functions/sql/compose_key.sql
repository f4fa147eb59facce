SELECT line_id, champion || coalesce(',' || conference, '') AS count_key
FROM archive
