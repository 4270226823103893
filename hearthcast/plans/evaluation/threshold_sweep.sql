-- uses: prediction_outcomes
WITH calls AS (
    SELECT model_name, cut_percent, went_up, (p_up >= cut_percent / 100)::INT AS prediction
    FROM (SELECT *, unnest(range(5, 100, 5))::INT AS cut_percent FROM prediction_outcomes)
)
SELECT *,
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_up,
    coalesce(
        (tp * tn - fp * fn)
        / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_up,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_up,
    row_number() OVER (PARTITION BY model_name ORDER BY round(mcc, 9) DESC, cut_percent) = 1
        AS is_best
FROM (
    SELECT model_name, cut_percent,
        count(*) FILTER (went_up = 1 AND prediction = 1) AS tp,
        count(*) FILTER (went_up = 0 AND prediction = 1) AS fp,
        count(*) FILTER (went_up = 1 AND prediction = 0) AS fn,
        count(*) FILTER (went_up = 0 AND prediction = 0) AS tn
    FROM calls
    GROUP BY ALL
)
