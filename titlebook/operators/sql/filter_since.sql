SELECT *
FROM archive
WHERE season >= 1970
