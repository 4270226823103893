-- uses: sheet_cells
SELECT region_id, measure, obs_date, reading FROM sheet_cells
