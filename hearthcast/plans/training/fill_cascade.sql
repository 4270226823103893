-- uses: predictor_values
WITH filled AS (
    SELECT region_id, obs_date, feature, coalesce(
        last(value IGNORE NULLS) OVER past,
        first(value IGNORE NULLS) OVER (past ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
        median(value) OVER (PARTITION BY feature)) AS value
    FROM predictor_values
    WHERE fold IS NOT NULL
    WINDOW past AS (PARTITION BY region_id, feature ORDER BY obs_date)
),
complete AS (FROM filled QUALIFY count(value) OVER (PARTITION BY region_id, obs_date) = 24)
SELECT * REPLACE (month_of_year::INT AS month_of_year, week_of_year::INT AS week_of_year)
FROM complete PIVOT (first(value) FOR feature IN (
    'interest', 'vacancy', 'adj_price', 'adj_value', 'rent', 'inventory', 'rent_lag1',
    'rent_lag3', 'inventory_lag1', 'inventory_lag3', 'rent_yoy', 'inventory_yoy', 'unrate',
    'unrate_lag1', 'unrate_lag3', 'unrate_yoy', 'price_4w_return', 'price_26w_return',
    'price_52w_return', 'price_vs_value_ratio', 'interest_4w_change', 'interest_52w_change',
    'month_of_year', 'week_of_year'
))
