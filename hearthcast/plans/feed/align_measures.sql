-- uses: current_series
SELECT region_id, obs_date,
    max(reading) FILTER (measure = 'price') AS price,
    max(reading) FILTER (measure = 'home_value') AS home_value,
    max(reading) FILTER (measure = 'rent') AS rent,
    max(reading) FILTER (measure = 'inventory') AS inventory,
    count(*)::INT AS n_measures
FROM current_series
WHERE measure IN ('price', 'home_value', 'rent', 'inventory')
GROUP BY ALL
