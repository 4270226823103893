-- Each backtest row's real return since the region's previous one.
-- uses: model_rows
SELECT region_id, obs_date,
    coalesce(adj_price / nullif(lag(adj_price) OVER w, 0) - 1, 0) AS period_return
FROM model_rows
WHERE fold IS NOT NULL
WINDOW w AS (PARTITION BY region_id ORDER BY obs_date)
