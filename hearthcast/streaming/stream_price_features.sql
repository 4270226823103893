-- uses: momentum_features, direction_labels
SELECT region_id, obs_date, m.adj_price, price_4w_return, price_26w_return, price_52w_return,
    went_up
FROM momentum_features m JOIN direction_labels USING (region_id, obs_date)
