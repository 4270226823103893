-- uses: sheet_cells
WITH leading_cells AS (
    SELECT * FROM sheet_cells
    QUALIFY rank() OVER (PARTITION BY measure ORDER BY size_rank, region_id) = 1
)
SELECT p.obs_date, p.region_id AS price_region_id, v.region_id AS value_region_id,
    p.reading AS price, v.reading AS home_value
FROM leading_cells p
JOIN leading_cells v ON date_trunc('month', p.obs_date) = date_trunc('month', v.obs_date)
WHERE p.measure = 'price' AND v.measure = 'home_value'
