-- uses: predictor_values, walk_forward_folds
WITH ranges AS (
    SELECT f.fold, feature, min(value) AS train_min, max(value) AS train_max
    FROM walk_forward_folds f
    JOIN predictor_values v ON v.is_complete AND v.pos < 260 + 52 * f.fold
    GROUP BY ALL
)
SELECT fold, feature, train_min, train_max, count(value) AS n_test,
    count(*) FILTER (value < train_min) AS n_below,
    count(*) FILTER (value > train_max) AS n_above,
    (n_below + n_above) / nullif(n_test, 0) AS outside_share
FROM ranges JOIN predictor_values USING (fold, feature)
GROUP BY fold, feature, train_min, train_max
