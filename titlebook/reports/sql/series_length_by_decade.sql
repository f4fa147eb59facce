WITH calendar AS (
    SELECT month(date) AS month, day(date) AS day, dayofyear(date) AS ordinal
    FROM range(DATE '2001-01-01', DATE '2002-01-01', INTERVAL 1 DAY) AS days (date)
),
parsed AS (
    SELECT
        try_cast(floor(season / 10) * 10 AS INT) AS decade,
        CASE score WHEN '4-0' THEN 4 WHEN '4-1' THEN 5 WHEN '4-2' THEN 6 WHEN '4-3' THEN 7 END
            AS games,
        CASE WHEN regexp_full_match(dates, '\d\d?\.\d\d?-\d\d?\.\d\d?')
            THEN regexp_extract_all(dates, '\d+')::INT[]
        END AS numbers
    FROM finals
    WHERE season IS NOT NULL
)
SELECT
    decade,
    count(*) AS results,
    count(*) FILTER (games = 4) AS sweeps,
    avg(games) AS mean_games,
    avg((closing.ordinal - opening.ordinal + 365) % 365 + 1) AS mean_days
FROM parsed
LEFT JOIN calendar opening ON opening.month = numbers[1] AND opening.day = numbers[2]
LEFT JOIN calendar closing ON closing.month = numbers[3] AND closing.day = numbers[4]
GROUP BY decade
