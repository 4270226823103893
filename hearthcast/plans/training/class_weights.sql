-- uses: model_rows, walk_forward_folds
SELECT f.fold,
    count(*) FILTER (went_up = 1) AS n_up,
    count(*) FILTER (went_up = 0) AS n_down,
    n_up / nullif(n_up + n_down, 0) AS up_share,
    n_down / nullif(n_up, 0) AS up_weight
FROM walk_forward_folds f
LEFT JOIN model_rows r ON r.is_complete AND r.pos < 260 + 52 * f.fold
GROUP BY f.fold
