-- uses: placed_features
SELECT region_id, obs_date, pos, fold, is_complete, adj_price, went_up FROM placed_features
