-- The header of every download that has the layout of its table.
-- uses: download_lines
SELECT layout, file_id, fields AS headings, dates AS heading_dates
FROM download_lines
WHERE line_no = 0 AND CASE layout
    WHEN 'series' THEN len(fields) = 2 AND fields[1] = 'observation_date' AND fields[2] <> ''
    ELSE list_has_all(fields, ['RegionID', 'RegionName'])
        AND list_count(dates) > 0
        AND list_unique(fields) = len(fields)
        AND len(fields) = list_count(dates) + len(list_intersect(
            fields, ['RegionID', 'SizeRank', 'RegionName', 'RegionType', 'StateName']))
END
