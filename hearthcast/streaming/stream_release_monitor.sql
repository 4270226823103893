SELECT published_on + (6 - dayofweek(published_on))::INT AS week_end, measure,
    count(*) AS n_releases,
    count(*) FILTER (reading IS NULL OR NOT isfinite(reading)) AS n_missing,
    count(*) FILTER (obs_date IS NULL) AS n_undated,
    min(published_on - obs_date)::INT AS min_delay_days,
    max(published_on - obs_date)::INT AS max_delay_days
FROM (SELECT DISTINCT *, published_at::DATE AS published_on FROM region_releases)
GROUP BY ALL
