-- uses: aligned_dataset
SELECT region_id, obs_date, cpi, price, home_value,
    lead(adj_price, 13) OVER w AS next_quarter,
    coalesce(next_quarter > adj_price, false)::INT AS went_up,
    interest, vacancy, adj_price, adj_value, rent, inventory,
    lag(rent, 1) OVER w AS rent_lag1,
    lag(rent, 3) OVER w AS rent_lag3,
    lag(inventory, 1) OVER w AS inventory_lag1,
    lag(inventory, 3) OVER w AS inventory_lag3,
    rent / nullif(lag(rent, 12) OVER w, 0) - 1 AS rent_yoy,
    inventory / nullif(lag(inventory, 12) OVER w, 0) - 1 AS inventory_yoy,
    unrate,
    lag(unrate, 1) OVER w AS unrate_lag1,
    lag(unrate, 3) OVER w AS unrate_lag3,
    unrate / nullif(lag(unrate, 12) OVER w, 0) - 1 AS unrate_yoy,
    adj_price / nullif(lag(adj_price, 4) OVER w, 0) - 1 AS price_4w_return,
    adj_price / nullif(lag(adj_price, 26) OVER w, 0) - 1 AS price_26w_return,
    adj_price / nullif(lag(adj_price, 52) OVER w, 0) - 1 AS price_52w_return,
    adj_price / nullif(adj_value, 0) AS price_vs_value_ratio,
    interest - lag(interest, 4) OVER w AS interest_4w_change,
    interest - lag(interest, 52) OVER w AS interest_52w_change,
    month(obs_date)::INT AS month_of_year,
    weekofyear(obs_date)::INT AS week_of_year
FROM (
    SELECT *,
        price / nullif(cpi, 0) * 100 AS adj_price,
        home_value / nullif(cpi, 0) * 100 AS adj_value
    FROM aligned_dataset
)
WINDOW w AS (PARTITION BY region_id ORDER BY obs_date)
