-- uses: placed_features, walk_forward_folds
WITH training AS (
    SELECT f.fold, went_up, price_52w_return AS value,
        median(price_52w_return) OVER (PARTITION BY f.fold) AS cut_point
    FROM walk_forward_folds f
    JOIN placed_features r ON r.is_complete AND r.pos < 260 + 52 * f.fold
),
rules AS (
    SELECT fold, cut_point,
        coalesce(avg(went_up) FILTER (value <= cut_point), avg(went_up)) AS p_low,
        coalesce(avg(went_up) FILTER (value > cut_point), avg(went_up)) AS p_high
    FROM training
    GROUP BY fold, cut_point
)
SELECT region_id, obs_date, fold, went_up, cut_point,
    if(price_52w_return > cut_point, p_high, p_low) AS p_up,
    (p_up > 0.5)::INT AS prediction
FROM placed_features JOIN rules USING (fold)
