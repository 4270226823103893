-- uses: read_series_files, read_sheet_files
WITH files AS (
    SELECT 'series' AS layout, file_id, file_name FROM series_files
    UNION ALL
    SELECT 'sheet', file_id, file_name FROM sheet_files
),
lengths AS (SELECT layout, file_id, count(*) - 1 AS length FROM download_lines GROUP BY ALL),
yields AS (
    SELECT layout, file_id, count(DISTINCT line_no) AS accepted, count(*) AS readings,
        count(*) - count(reading) AS missing, min(obs_date) AS first_date,
        max(obs_date) AS last_date
    FROM (
        SELECT 'series' AS layout, file_id, line_no, obs_date, reading FROM read_series_files
        UNION ALL
        SELECT 'sheet', file_id, line_no, obs_date, reading FROM read_sheet_files
    )
    GROUP BY ALL
)
SELECT layout, file_id, file_name,
    CASE
        WHEN length IS NULL THEN 'empty'
        WHEN headings IS NULL THEN 'bad_header'
        WHEN accepted IS NULL THEN 'no_rows'
        WHEN accepted < length THEN 'partial'
        ELSE 'ok'
    END AS verdict,
    coalesce(length, 0) AS n_lines,
    coalesce(length, 0) - coalesce(accepted, 0) AS n_rejected,
    coalesce(readings, 0) AS n_readings,
    coalesce(missing, 0) AS n_missing,
    first_date, last_date
FROM files
LEFT JOIN lengths USING (layout, file_id)
LEFT JOIN accepted_headers USING (layout, file_id)
LEFT JOIN yields USING (layout, file_id)
