SELECT
    result_id,
    if(season >= 1970, concat(joined, ',', conference), rtrim(joined, ',')) AS line
FROM (
    SELECT
        *,
        concat(season, ',', dates, ',', champion, ',', score, ',', runner_up, ',', mvp) AS joined
    FROM cleaned_finals
)
