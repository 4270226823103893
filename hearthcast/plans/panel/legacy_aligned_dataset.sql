-- uses: sheet_cells, macro_readings
WITH macro_side AS (
    SELECT d.obs_date, interest.reading AS interest, vacancy.reading AS vacancy, cpi.reading AS cpi
    FROM (SELECT DISTINCT obs_date FROM macro_readings WHERE series <> 'unrate') d
    ASOF JOIN (FROM macro_readings WHERE series = 'interest' AND reading IS NOT NULL) interest
        ON d.obs_date >= interest.obs_date
    ASOF JOIN (FROM macro_readings WHERE series = 'vacancy' AND reading IS NOT NULL) vacancy
        ON d.obs_date >= vacancy.obs_date
    ASOF JOIN (FROM macro_readings WHERE series = 'cpi' AND reading IS NOT NULL) cpi
        ON d.obs_date >= cpi.obs_date
),
price_side AS (
    SELECT p.region_id, p.obs_date, p.reading AS price, v.reading AS home_value
    FROM sheet_cells p
    JOIN sheet_cells v ON v.region_id = p.region_id AND last_day(v.obs_date) = last_day(p.obs_date)
    WHERE p.measure = 'price' AND v.measure = 'home_value'
),
either_side AS (
    SELECT region_id, obs_date FROM price_side
    UNION
    SELECT region_id, unnest((SELECT list(obs_date) FROM macro_side))
    FROM (SELECT DISTINCT region_id FROM price_side)
)
SELECT region_id, obs_date, interest, vacancy, cpi, price, home_value,
    rent.reading AS rent, inventory.reading AS inventory, unrate.reading AS unrate
FROM either_side
LEFT JOIN macro_side USING (obs_date)
LEFT JOIN price_side USING (region_id, obs_date)
LEFT JOIN (FROM sheet_cells WHERE measure = 'rent') rent USING (region_id, obs_date)
LEFT JOIN (FROM sheet_cells WHERE measure = 'inventory') inventory USING (region_id, obs_date)
LEFT JOIN (FROM macro_readings WHERE series = 'unrate') unrate USING (obs_date)
