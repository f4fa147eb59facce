WITH listings AS (
    SELECT team, min(conference) AS conference
    FROM conference_members
    WHERE conference IN ('E', 'W')
    GROUP BY team
),

renamed_finals AS (
    SELECT f.* REPLACE (
        coalesce(won.new_name, f.champion) AS champion,
        coalesce(lost.new_name, f.runner_up) AS runner_up
    )
    FROM finals f
    LEFT JOIN team_aliases won ON f.champion = won.old_name
    LEFT JOIN team_aliases lost ON f.runner_up = lost.old_name
),

cleaned_finals AS (
    SELECT f.*, CASE WHEN f.season >= 1970 THEN l.conference END AS conference
    FROM renamed_finals f
    LEFT JOIN listings l ON f.champion = l.team
),

area_titles AS (
    SELECT
        CASE conference WHEN 'E' THEN 'areaEast' WHEN 'W' THEN 'areaWest' ELSE 'noArea' END AS area,
        champion,
        count(*) AS titles
    FROM cleaned_finals
    WHERE champion IS NOT NULL
    GROUP BY ALL
),

latest_reports AS (
    SELECT *
    FROM cleaned_finals
    WHERE season IS NOT NULL AND champion IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league_id, season ORDER BY result_id DESC) = 1
),

corrected_finals AS (
    SELECT * FROM finals WHERE result_id NOT IN (SELECT result_id FROM result_corrections)
    UNION ALL
    SELECT result_id, league_id, season, dates, champion, score, runner_up, mvp
    FROM result_corrections
    QUALIFY NOT withdrawn AND row_number() OVER (
        PARTITION BY result_id ORDER BY issued_at DESC, correction_id DESC
    ) = 1
),

corrected_titles AS (
    SELECT
        coalesce(a.new_name, f.champion) AS champion,
        CASE WHEN f.season >= 1970 THEN l.conference END AS conference,
        count(*) AS titles
    FROM corrected_finals f
    LEFT JOIN team_aliases a ON f.champion = a.old_name
    LEFT JOIN listings l ON coalesce(a.new_name, f.champion) = l.team
    WHERE f.champion IS NOT NULL
    GROUP BY 1, 2
),

raw_fields AS (
    SELECT
        *,
        string_split(rtrim(line, ','), ',') AS fields,
        CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN try_cast(fields[1] AS INT) END
            AS season,
        len(fields) IN (5, 6) AND season IS NOT NULL AS is_valid
    FROM result_lines
),

raw_results AS (
    SELECT
        line_id, feed_id, batch_no, line, season, fields[1] AS season_text, fields[2] AS dates,
        fields[3] AS champion, fields[4] AS score, fields[5] AS runner_up, fields[6] AS mvp
    FROM raw_fields
    WHERE is_valid
),

cleaned_raw AS (
    SELECT
        r.* REPLACE (
            coalesce(won.new_name, r.champion) AS champion,
            coalesce(lost.new_name, r.runner_up) AS runner_up
        ),
        CASE WHEN r.season >= 1970 THEN l.conference END AS conference
    FROM raw_results r
    LEFT JOIN team_aliases won ON r.champion = won.old_name
    LEFT JOIN team_aliases lost ON r.runner_up = lost.old_name
    LEFT JOIN listings l ON coalesce(won.new_name, r.champion) = l.team
),

archive_fields AS (
    SELECT
        line_id,
        CASE WHEN rtrim(line, ',') = '' THEN [] ELSE string_split(rtrim(line, ','), ',') END
            AS fields,
        CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN try_cast(fields[1] AS INT) END
            AS season
    FROM tagged_lines
),

archive AS (
    SELECT
        line_id, season, fields[2] AS dates, fields[3] AS champion, fields[4] AS score,
        fields[5] AS runner_up, nullif(fields[6], '') AS mvp, fields[7] AS conference
    FROM archive_fields
    WHERE len(fields) BETWEEN 5 AND 7 AND season IS NOT NULL
),

line_titles AS (
    SELECT
        origin,
        champion,
        conference,
        champion || coalesce(',' || conference, '') AS count_key,
        CASE conference WHEN 'E' THEN 0 WHEN 'W' THEN 1 ELSE 2 END AS bucket,
        CASE conference WHEN 'E' THEN 'areaEast' WHEN 'W' THEN 'areaWest' ELSE 'noArea' END AS area,
        count(*) AS titles,
        count(*) FILTER (season >= 1970) AS recent_titles
    FROM (
        SELECT 'raw' AS origin, season, champion, conference FROM cleaned_raw
        UNION ALL
        SELECT 'archive', season, champion, conference FROM archive
    )
    GROUP BY origin, champion, conference
),

raw_titles AS (SELECT * FROM line_titles WHERE origin = 'raw'),

archive_titles AS (SELECT * FROM line_titles WHERE origin = 'archive'),

delivered_records AS (
    SELECT
        file_id,
        file_name,
        record_no,
        regexp_full_match(record, pattern) AS is_valid,
        regexp_extract(record, pattern, 1) AS count_key,
        split_part(count_key, ',', 1) AS champion,
        nullif(split_part(count_key, ',', 2), '') AS conference,
        try_cast(regexp_extract(record, pattern, 2) AS BIGINT) AS titles
    FROM (
        SELECT
            file_id,
            file_name,
            '(?s)^(.*)' || if(named, '  ', chr(9)) || '([0-9]{1,10})$' AS pattern,
            unnest(records) AS record,
            generate_subscripts(records, 1) AS record_no
        FROM (
            SELECT DISTINCT
                file_id,
                file_name,
                ends_with(file_name, '.txt') AS named,
                [r FOR r IN string_split(content, chr(10) || if(named, ' ', '')) IF r <> '']
                    AS records
            FROM count_files
        )
    )
)

