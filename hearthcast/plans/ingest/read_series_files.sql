-- uses: download_lines, accepted_headers
SELECT file_id, line_no, headings[2] AS series_code, dates[1] AS obs_date, numbers[2] AS reading
FROM download_lines JOIN accepted_headers USING (layout, file_id)
WHERE layout = 'series' AND line_no > 0 AND len(fields) = 2 AND dates[1] IS NOT NULL
