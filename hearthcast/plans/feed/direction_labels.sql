-- uses: momentum_features
SELECT a.region_id, a.obs_date, a.obs_date + 91 AS target_date, a.adj_price,
    b.adj_price AS next_quarter,
    (b.adj_price > a.adj_price)::INT AS went_up,
    b.adj_price / nullif(a.adj_price, 0) - 1 AS quarter_return
FROM momentum_features a
LEFT JOIN momentum_features b ON a.region_id = b.region_id AND b.obs_date = a.obs_date + 91
