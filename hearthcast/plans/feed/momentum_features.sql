-- uses: asof_join
SELECT region_id, obs_date, adj_price, adj_value,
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
    FROM asof_join
)
WINDOW w AS (PARTITION BY region_id ORDER BY obs_date)
