-- One row per priced row and predictor, missing values included.
-- uses: placed_features
SELECT region_id, obs_date, pos, fold, is_complete, went_up, feature, value
FROM placed_features UNPIVOT INCLUDE NULLS (value FOR feature IN (
    interest, vacancy, adj_price, adj_value, rent, inventory, rent_lag1, rent_lag3,
    inventory_lag1, inventory_lag3, rent_yoy, inventory_yoy, unrate, unrate_lag1, unrate_lag3,
    unrate_yoy, price_4w_return, price_26w_return, price_52w_return, price_vs_value_ratio,
    interest_4w_change, interest_52w_change, month_of_year, week_of_year
))
