-- uses: read_series_files
SELECT series_code, obs_date, reading, file_id
FROM read_series_files JOIN series_files USING (file_id)
QUALIFY row_number() OVER (
    PARTITION BY series_code, obs_date ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1
