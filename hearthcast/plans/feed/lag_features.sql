-- uses: current_series
SELECT region_id, measure, obs_date, reading,
    lag(reading, 1) OVER w AS reading_lag1,
    lag(reading, 3) OVER w AS reading_lag3,
    reading / nullif(lag(reading, 12) OVER w, 0) - 1 AS reading_yoy
FROM current_series
WINDOW w AS (PARTITION BY region_id, measure ORDER BY obs_date)
