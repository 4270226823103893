-- uses: prediction_outcomes
WITH by_date AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, obs_date, count(*) AS n,
        count(*) FILTER (a.is_correct AND NOT b.is_correct) AS n_a,
        count(*) FILTER (b.is_correct AND NOT a.is_correct) AS n_b
    FROM prediction_outcomes a JOIN prediction_outcomes b USING (region_id, obs_date)
    WHERE a.model_name < b.model_name
    GROUP BY ALL
),
gaps AS (
    SELECT *, (n_a - n_b) / n AS gap,
        gap - avg(gap) OVER (PARTITION BY model_a, model_b) AS excess,
        row_number() OVER (PARTITION BY model_a, model_b ORDER BY obs_date) AS place
    FROM by_date
),
spreads AS (
    SELECT model_a, model_b, sum(x.excess * y.excess * (1 - abs(x.place - y.place) / 13)) AS v
    FROM gaps x JOIN gaps y USING (model_a, model_b)
    WHERE abs(x.place - y.place) < 13
    GROUP BY ALL
)
SELECT model_a, model_b, sum(n)::BIGINT AS n_shared, sum(n_a)::BIGINT AS n_only_a,
    sum(n_b)::BIGINT AS n_only_b, count(*)::INT AS n_dates, avg(gap) AS mean_gap,
    sqrt(greatest(any_value(v), 0)) / count(*) AS std_error
FROM gaps JOIN spreads USING (model_a, model_b)
GROUP BY model_a, model_b
