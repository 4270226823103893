-- uses: feature_table, point_in_time_features
SELECT region_id, count(*) AS n_rows,
    count(*) - count(f.next_quarter) AS n_forced,
    min(reach)::INT AS min_days, max(reach)::INT AS max_days,
    count(p.went_up) AS n_comparable,
    count(*) FILTER (p.went_up <> f.went_up) AS n_flipped
FROM (
    SELECT *, lead(obs_date, 13) OVER (PARTITION BY region_id ORDER BY obs_date) - obs_date AS reach
    FROM feature_table
) f
LEFT JOIN point_in_time_features p USING (region_id, obs_date)
WHERE f.adj_price IS NOT NULL
GROUP BY ALL
