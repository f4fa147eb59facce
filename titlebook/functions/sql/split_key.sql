SELECT DISTINCT count_key, champion AS entity, conference AS tag
FROM delivered_records
WHERE is_valid
