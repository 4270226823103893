-- uses: model_rows
SELECT f.fold,
    max(obs_date) FILTER (pos < 260 + 52 * f.fold) AS train_last_date,
    min(obs_date) FILTER (r.fold = f.fold) AS test_first_date,
    max(obs_date) FILTER (r.fold = f.fold) AS test_last_date,
    (count(DISTINCT obs_date) FILTER (r.fold = f.fold))::INT AS n_test_dates,
    count(*) FILTER (r.fold = f.fold) AS n_test,
    count(*) FILTER (pos < 260 + 52 * f.fold) AS n_history,
    count(*) FILTER (pos < 260 + 52 * f.fold AND is_complete) AS n_train
FROM (SELECT DISTINCT fold FROM model_rows) f
JOIN model_rows r ON r.pos < 312 + 52 * f.fold
GROUP BY f.fold
