SELECT *, (rank() OVER (PARTITION BY area ORDER BY titles DESC))::INT AS place
FROM area_titles
QUALIFY place <= 10
