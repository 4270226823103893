-- uses: prediction_outcomes
SELECT region_id, model_name, tp + fp + fn + tn AS n,
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_up,
    coalesce(
        (tp * tn - fp * fn)
        / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_up,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_up,
    (fp + tn) / n AS always_down_accuracy,
    row_number() OVER (PARTITION BY region_id ORDER BY round(mcc, 9) DESC, model_name) = 1
        AS is_best
FROM (
    SELECT region_id, model_name,
        count(*) FILTER (went_up = 1 AND prediction = 1) AS tp,
        count(*) FILTER (went_up = 0 AND prediction = 1) AS fp,
        count(*) FILTER (went_up = 1 AND prediction = 0) AS fn,
        count(*) FILTER (went_up = 0 AND prediction = 0) AS tn
    FROM prediction_outcomes
    GROUP BY ALL
)
