-- uses: current_series
WITH monthly AS (
    SELECT region_id, measure, date_trunc('month', obs_date)::DATE AS obs_month,
        arg_max(reading, obs_date) AS reading
    FROM current_series
    WHERE reading IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, m1.reading AS reading_lag1, m3.reading AS reading_lag3,
    m.reading / nullif(m12.reading, 0) - 1 AS reading_yoy
FROM monthly m
LEFT JOIN monthly m1 ON m1.region_id = m.region_id AND m1.measure = m.measure
    AND m1.obs_month = m.obs_month - INTERVAL 1 MONTH
LEFT JOIN monthly m3 ON m3.region_id = m.region_id AND m3.measure = m.measure
    AND m3.obs_month = m.obs_month - INTERVAL 3 MONTH
LEFT JOIN monthly m12 ON m12.region_id = m.region_id AND m12.measure = m.measure
    AND m12.obs_month = m.obs_month - INTERVAL 12 MONTH
