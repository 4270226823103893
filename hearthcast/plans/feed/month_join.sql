-- uses: current_series
WITH monthly AS (SELECT *, date_trunc('month', obs_date)::DATE AS obs_month FROM current_series)
SELECT region_id, p.obs_date, obs_month, p.reading AS price, v.obs_date AS value_date,
    v.reading AS home_value, p.reading / nullif(v.reading, 0) AS price_vs_value_ratio
FROM monthly p
LEFT JOIN (
    SELECT * FROM monthly WHERE measure = 'home_value'
    QUALIFY obs_date = max(obs_date) OVER (PARTITION BY region_id, obs_month)
) v USING (region_id, obs_month)
WHERE p.measure = 'price'
