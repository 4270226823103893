-- uses: feature_table, model_rows
WITH trends AS (
    SELECT region_id, obs_date,
        adj_price > lag(adj_price, 13) OVER (PARTITION BY region_id ORDER BY obs_date) AS has_risen
    FROM feature_table
),
calls AS (
    SELECT r.went_up,
        unnest(['always_down', 'always_up', 'last_quarter', 'last_year']) AS rule,
        unnest([0, 1, coalesce(has_risen::INT, 0), coalesce(y.went_up, 0)]) AS prediction
    FROM model_rows r
    JOIN trends USING (region_id, obs_date)
    LEFT JOIN feature_table y ON y.region_id = r.region_id AND y.obs_date = r.obs_date - 364
    WHERE r.fold IS NOT NULL
)
SELECT *,
    (tp + tn) / n AS accuracy,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_up,
    coalesce(
        (tp * tn - fp * fn)
        / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_up,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_up
FROM (
    SELECT rule, count(*) AS n, count(*) FILTER (went_up = 1) AS n_up,
        count(*) FILTER (went_up = 1 AND prediction = 1) AS tp,
        count(*) FILTER (went_up = 0 AND prediction = 1) AS fp,
        count(*) FILTER (went_up = 1 AND prediction = 0) AS fn,
        count(*) FILTER (went_up = 0 AND prediction = 0) AS tn
    FROM calls
    GROUP BY ALL
)
