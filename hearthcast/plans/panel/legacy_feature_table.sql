-- uses: legacy_aligned_dataset
WITH sparse AS (
    SELECT region_id, obs_date,
        coalesce(lead(adj_price, 13) OVER w > adj_price, false)::INT AS went_up,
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
        unrate / nullif(lag(unrate, 12) OVER w, 0) - 1 AS unrate_yoy
    FROM (
        SELECT *,
            price / nullif(cpi, 0) * 100 AS adj_price,
            home_value / nullif(cpi, 0) * 100 AS adj_value
        FROM legacy_aligned_dataset
    )
    WINDOW w AS (PARTITION BY region_id ORDER BY obs_date)
)
SELECT region_id, obs_date, went_up,
    last(COLUMNS(* EXCLUDE (region_id, obs_date, went_up)) IGNORE NULLS)
        OVER (PARTITION BY region_id ORDER BY obs_date)
FROM sparse
