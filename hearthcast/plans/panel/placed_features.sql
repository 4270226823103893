-- The priced feature rows with their position, fold and completeness.
-- uses: feature_table
SELECT *,
    (dense_rank() OVER (ORDER BY obs_date) - 1)::INT AS pos,
    CASE WHEN pos >= 260 THEN (pos - 260) // 52 END AS fold,
    list_count([
        interest, vacancy, adj_price, adj_value, rent, inventory, rent_lag1, rent_lag3,
        inventory_lag1, inventory_lag3, rent_yoy, inventory_yoy, unrate, unrate_lag1, unrate_lag3,
        unrate_yoy, price_4w_return, price_26w_return, price_52w_return, price_vs_value_ratio,
        interest_4w_change, interest_52w_change, month_of_year, week_of_year
    ]) = 24 AS is_complete
FROM feature_table
WHERE adj_price IS NOT NULL
