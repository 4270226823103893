-- uses: standing_calls, direction_labels
SELECT model_name, c.region_id, c.obs_date, forecast_id, (p_up > 0.5)::INT AS prediction,
    c.obs_date + 91 AS target_date, a.adj_price, b.adj_price AS next_quarter,
    (b.adj_price > a.adj_price)::INT AS went_up,
    CASE (b.adj_price > a.adj_price) = (p_up > 0.5)
        WHEN true THEN 'correct' WHEN false THEN 'wrong' ELSE 'open' END AS status
FROM standing_calls c
LEFT JOIN direction_labels a ON a.region_id = c.region_id AND a.obs_date = c.obs_date
LEFT JOIN direction_labels b ON b.region_id = c.region_id AND b.obs_date = c.obs_date + 91
