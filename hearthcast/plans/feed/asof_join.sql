-- uses: current_series, macro_readings
SELECT p.region_id, p.obs_date, interest.reading AS interest, vacancy.reading AS vacancy,
    cpi.reading AS cpi, p.reading AS price, home_value.reading AS home_value,
    rent.reading AS rent, inventory.reading AS inventory, unrate.reading AS unrate,
    home_value.obs_date AS value_date, rent.obs_date AS rent_date,
    inventory.obs_date AS inventory_date
FROM (FROM current_series WHERE measure = 'price') p
ASOF LEFT JOIN (FROM current_series WHERE measure = 'home_value' AND reading IS NOT NULL) home_value
    ON p.region_id = home_value.region_id AND p.obs_date >= home_value.obs_date
ASOF LEFT JOIN (FROM current_series WHERE measure = 'rent' AND reading IS NOT NULL) rent
    ON p.region_id = rent.region_id AND p.obs_date >= rent.obs_date
ASOF LEFT JOIN (FROM current_series WHERE measure = 'inventory' AND reading IS NOT NULL) inventory
    ON p.region_id = inventory.region_id AND p.obs_date >= inventory.obs_date
ASOF LEFT JOIN (FROM macro_readings WHERE series = 'interest' AND reading IS NOT NULL) interest
    ON p.obs_date >= interest.obs_date
ASOF LEFT JOIN (FROM macro_readings WHERE series = 'vacancy' AND reading IS NOT NULL) vacancy
    ON p.obs_date >= vacancy.obs_date
ASOF LEFT JOIN (FROM macro_readings WHERE series = 'cpi' AND reading IS NOT NULL) cpi
    ON p.obs_date >= cpi.obs_date
ASOF LEFT JOIN (FROM macro_readings WHERE series = 'unrate' AND reading IS NOT NULL) unrate
    ON p.obs_date >= unrate.obs_date
