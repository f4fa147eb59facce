SELECT
    if(season >= 1970, concat(joined, ',', conference), rtrim(joined, ',')) AS line
FROM (
    SELECT
        *,
        concat(season, ',', dates, ',', champion, ',', score, ',', runner_up, ',', mvp) AS joined
    FROM cleaned_finals
    WHERE season IS NOT NULL
        AND runner_up <> ''
        AND NOT regexp_matches(concat(dates, champion, score, runner_up, mvp), '[,\r\n]')
)
