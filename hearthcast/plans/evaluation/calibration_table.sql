-- uses: prediction_outcomes
SELECT model_name, least(floor(p_up * 10), 9)::INT AS band, count(*) AS n,
    sum(went_up)::BIGINT AS n_up,
    avg(p_up) AS mean_p_up,
    avg(went_up) AS up_share,
    avg((p_up - went_up) ** 2) AS brier_score
FROM prediction_outcomes
GROUP BY ALL
