-- uses: current_series
WITH known AS (SELECT * FROM current_series WHERE reading IS NOT NULL)
SELECT s.region_id, s.measure, s.obs_date, s.reading,
    earlier.reading AS forward_filled,
    later.reading AS backward_filled,
    coalesce(earlier.reading, later.reading) AS filled,
    coalesce(earlier.obs_date, later.obs_date) AS source_date
FROM current_series s
ASOF LEFT JOIN known earlier ON s.region_id = earlier.region_id AND s.measure = earlier.measure
    AND s.obs_date >= earlier.obs_date
ASOF LEFT JOIN known later ON s.region_id = later.region_id AND s.measure = later.measure
    AND s.obs_date <= later.obs_date
