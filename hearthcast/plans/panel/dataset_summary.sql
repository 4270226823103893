-- uses: aligned_dataset, model_rows
SELECT region_id, region_name, count(*) AS n_loaded,
    min(obs_date) AS first_date, max(obs_date) AS last_date,
    count(pos) AS n_kept,
    min(obs_date) FILTER (pos IS NOT NULL) AS first_priced,
    max(obs_date) FILTER (pos IS NOT NULL) AS last_priced,
    count(*) FILTER (is_complete) AS n_complete,
    count(fold) AS n_backtest,
    count(*) FILTER (went_up = 1) AS n_up
FROM price_sheet
JOIN aligned_dataset USING (region_id)
LEFT JOIN model_rows USING (region_id, obs_date)
GROUP BY ALL
