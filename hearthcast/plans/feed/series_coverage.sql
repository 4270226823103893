-- uses: current_series
WITH marked AS (
    SELECT *,
        count(reading) OVER (PARTITION BY region_id, measure ORDER BY obs_date) AS run_no,
        obs_date - lag(obs_date) OVER (
            PARTITION BY region_id, measure, reading IS NULL ORDER BY obs_date) AS days
    FROM current_series
),
runs AS (
    SELECT *,
        count(*) FILTER (reading IS NULL) OVER (PARTITION BY region_id, measure, run_no) AS run
    FROM marked
)
SELECT region_id, measure, count(*) AS n_rows, count(*) - count(reading) AS n_missing,
    min(obs_date) FILTER (reading IS NOT NULL) AS first_date,
    max(obs_date) FILTER (reading IS NOT NULL) AS last_date,
    max(run)::INT AS longest_null_run,
    (max(days) FILTER (reading IS NOT NULL))::INT AS longest_gap_days
FROM runs
GROUP BY ALL
