-- uses: model_rows
WITH numbered AS (
    SELECT obs_date, dense_rank() OVER (ORDER BY obs_date) - 1 AS number
    FROM model_rows
    WHERE pos < 260 AND is_complete
),
splits AS (
    SELECT split_no, n // 4 AS t, n - (3 - split_no) * t AS first_valid
    FROM (SELECT count(DISTINCT obs_date) AS n, unnest([0, 1, 2]) AS split_no FROM numbered)
)
SELECT split_no,
    max(obs_date) FILTER (number < first_valid) AS train_last_date,
    min(obs_date) FILTER (number >= first_valid) AS valid_first_date,
    max(obs_date) AS valid_last_date,
    count(*) FILTER (number < first_valid) AS n_train,
    count(*) FILTER (number >= first_valid) AS n_valid
FROM splits JOIN numbered ON number < first_valid + t
WHERE t > 0
GROUP BY ALL
