-- uses: sheet_cells
SELECT region_id, measure, obs_date,
    (row_number() OVER (PARTITION BY region_id, measure ORDER BY obs_date) - 1)::INT AS pos,
    reading
FROM sheet_cells
WHERE region_name = 'Nationwide'
