-- uses: download_lines, accepted_headers
SELECT * FROM (
    SELECT file_id, line_no,
        unnest(heading_dates) AS obs_date,
        try_cast(fields[list_position(headings, 'RegionID')] AS BIGINT) AS region_id,
        nullif(fields[list_position(headings, 'RegionName')], '') AS region_name,
        nullif(fields[list_position(headings, 'StateName')], '') AS state_name,
        unnest(numbers) AS reading
    FROM download_lines JOIN accepted_headers USING (layout, file_id)
    WHERE layout = 'sheet' AND line_no > 0 AND len(fields) = len(headings)
        AND regexp_full_match(fields[list_position(headings, 'RegionID')], '\d{1,18}')
)
WHERE obs_date IS NOT NULL
