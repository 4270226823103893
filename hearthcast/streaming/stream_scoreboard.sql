-- uses: prediction_outcomes
SELECT *,
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    coalesce(
        (tp * tn - fp * fn)
        / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc
FROM (
    SELECT model_name, fold,
        count(*) FILTER (went_up = 1 AND prediction = 1) AS tp,
        count(*) FILTER (went_up = 0 AND prediction = 1) AS fp,
        count(*) FILTER (went_up = 1 AND prediction = 0) AS fn,
        count(*) FILTER (went_up = 0 AND prediction = 0) AS tn
    FROM prediction_outcomes
    GROUP BY ALL
)
