-- uses: predictor_values, tuning_splits
WITH training AS (
    SELECT split_no, feature, value, went_up,
        median(value) OVER (PARTITION BY split_no, feature) AS cut_point
    FROM tuning_splits JOIN predictor_values ON is_complete AND obs_date <= train_last_date
),
rules AS (
    SELECT split_no, feature, cut_point,
        coalesce(avg(went_up) FILTER (value <= cut_point), avg(went_up)) AS p_low,
        coalesce(avg(went_up) FILTER (value > cut_point), avg(went_up)) AS p_high
    FROM training
    GROUP BY split_no, feature, cut_point
),
calls AS (
    SELECT split_no, feature, went_up,
        (if(value > cut_point, p_high, p_low) > 0.5)::INT AS prediction
    FROM tuning_splits
    JOIN predictor_values ON is_complete AND obs_date BETWEEN valid_first_date AND valid_last_date
    JOIN rules USING (split_no, feature)
),
counts AS (
    SELECT split_no, feature,
        count(*) FILTER (went_up = 1 AND prediction = 1) AS tp,
        count(*) FILTER (went_up = 0 AND prediction = 1) AS fp,
        count(*) FILTER (went_up = 1 AND prediction = 0) AS fn,
        count(*) FILTER (went_up = 0 AND prediction = 0) AS tn
    FROM calls
    GROUP BY ALL
),
scores AS (
    SELECT split_no, feature,
        coalesce(
            (tp * tn - fp * fn)
            / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc
    FROM counts
)
SELECT feature,
    max(mcc) FILTER (split_no = 0) AS mcc_0,
    max(mcc) FILTER (split_no = 1) AS mcc_1,
    max(mcc) FILTER (split_no = 2) AS mcc_2,
    avg(mcc) AS mean_mcc,
    row_number() OVER (ORDER BY round(avg(mcc), 9) DESC, feature) = 1 AS is_best
FROM scores
GROUP BY feature
