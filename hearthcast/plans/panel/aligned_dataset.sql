-- uses: sheet_cells, macro_readings
WITH calendar AS (
    SELECT obs_date FROM sheet_cells WHERE measure = 'price'
    UNION
    SELECT obs_date FROM macro_readings WHERE series <> 'unrate'
),
merged AS (
    SELECT s.region_id, s.obs_date, interest.reading AS interest, vacancy.reading AS vacancy,
        cpi.reading AS cpi, price.reading AS price, v.reading AS home_value,
        rent.reading AS rent, inventory.reading AS inventory, unrate.reading AS unrate
    FROM (
        SELECT region_id, unnest((SELECT list(obs_date) FROM calendar)) AS obs_date
        FROM price_sheet
    ) s
    LEFT JOIN (FROM macro_readings WHERE series = 'interest') interest USING (obs_date)
    LEFT JOIN (FROM macro_readings WHERE series = 'vacancy') vacancy USING (obs_date)
    LEFT JOIN (FROM macro_readings WHERE series = 'cpi') cpi USING (obs_date)
    LEFT JOIN (FROM macro_readings WHERE series = 'unrate') unrate USING (obs_date)
    LEFT JOIN (FROM sheet_cells WHERE measure = 'price') price USING (region_id, obs_date)
    LEFT JOIN (FROM sheet_cells WHERE measure = 'rent') rent USING (region_id, obs_date)
    LEFT JOIN (FROM sheet_cells WHERE measure = 'inventory') inventory USING (region_id, obs_date)
    LEFT JOIN (FROM sheet_cells WHERE measure = 'home_value') v
        ON v.region_id = s.region_id AND last_day(v.obs_date) = last_day(price.obs_date)
)
SELECT region_id, obs_date,
    coalesce(last(interest IGNORE NULLS) OVER past, first(interest IGNORE NULLS) OVER future)
        AS interest,
    coalesce(last(vacancy IGNORE NULLS) OVER past, first(vacancy IGNORE NULLS) OVER future)
        AS vacancy,
    coalesce(last(cpi IGNORE NULLS) OVER past, first(cpi IGNORE NULLS) OVER future) AS cpi,
    price, home_value,
    coalesce(last(rent IGNORE NULLS) OVER past, first(rent IGNORE NULLS) OVER future) AS rent,
    coalesce(last(inventory IGNORE NULLS) OVER past, first(inventory IGNORE NULLS) OVER future)
        AS inventory,
    coalesce(last(unrate IGNORE NULLS) OVER past, first(unrate IGNORE NULLS) OVER future) AS unrate
FROM merged
WINDOW past AS (PARTITION BY region_id ORDER BY obs_date),
    future AS (past ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
