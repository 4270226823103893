-- uses: current_series
SELECT region_id,
    arg_max(reading, obs_date) FILTER (measure = 'price' AND is_read) AS price,
    arg_max(reading, obs_date) FILTER (measure = 'home_value' AND is_read) AS home_value,
    arg_max(reading, obs_date) FILTER (measure = 'rent' AND is_read) AS rent,
    arg_max(reading, obs_date) FILTER (measure = 'inventory' AND is_read) AS inventory,
    max(obs_date) FILTER (measure = 'price' AND is_read) AS price_date,
    max(obs_date) FILTER (measure = 'home_value' AND is_read) AS value_date,
    max(obs_date) FILTER (measure = 'rent' AND is_read) AS rent_date,
    max(obs_date) FILTER (measure = 'inventory' AND is_read) AS inventory_date
FROM (SELECT *, reading IS NOT NULL AS is_read FROM current_series)
WHERE measure IN ('price', 'home_value', 'rent', 'inventory')
GROUP BY ALL
