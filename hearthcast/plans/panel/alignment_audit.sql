-- uses: sheet_cells, aligned_dataset, point_in_time_dataset
WITH observed AS (
    SELECT region_id, measure, count(*) AS n_observed,
        count(*) FILTER (NOT is_attached) AS n_lost,
        min(obs_date) FILTER (is_attached) AS first_attached
    FROM (
        SELECT *, obs_date IN (SELECT obs_date FROM aligned_dataset) AS is_attached
        FROM sheet_cells
    )
    WHERE reading IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT region_id, obs_date, p.region_id IS NOT NULL AS is_week,
        unnest(['rent', 'inventory']) AS measure,
        unnest([a.rent IS DISTINCT FROM p.rent, a.inventory IS DISTINCT FROM p.inventory])
            AS differs
    FROM aligned_dataset a LEFT JOIN point_in_time_dataset p USING (region_id, obs_date)
)
SELECT region_id, measure,
    coalesce(max(n_observed), 0) AS n_observed,
    coalesce(max(n_lost), 0) AS n_lost,
    count(*) FILTER (obs_date < first_attached) AS n_backfilled,
    count(*) FILTER (is_week AND differs) AS n_different
FROM compared LEFT JOIN observed USING (region_id, measure)
GROUP BY ALL
