-- uses: predictor_values, walk_forward_folds
WITH medians AS (
    SELECT f.fold, feature, median(value) AS middle
    FROM walk_forward_folds f
    JOIN predictor_values v ON v.is_complete AND v.pos < 260 + 52 * f.fold
    GROUP BY ALL
),
filled AS (
    SELECT region_id, obs_date, fold,
        (24 - count(value) OVER (PARTITION BY region_id, obs_date))::INT AS n_missing,
        feature, coalesce(value, middle) AS value
    FROM predictor_values LEFT JOIN medians USING (fold, feature)
    WHERE fold IS NOT NULL
)
SELECT * REPLACE (month_of_year::INT AS month_of_year, week_of_year::INT AS week_of_year)
FROM filled PIVOT (first(value) FOR feature IN (
    'interest', 'vacancy', 'adj_price', 'adj_value', 'rent', 'inventory', 'rent_lag1',
    'rent_lag3', 'inventory_lag1', 'inventory_lag3', 'rent_yoy', 'inventory_yoy', 'unrate',
    'unrate_lag1', 'unrate_lag3', 'unrate_yoy', 'price_4w_return', 'price_26w_return',
    'price_52w_return', 'price_vs_value_ratio', 'interest_4w_change', 'interest_52w_change',
    'month_of_year', 'week_of_year'
))
