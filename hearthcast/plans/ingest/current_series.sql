SELECT region_id, measure, obs_date,
    CASE WHEN isfinite(reading) THEN reading END AS reading,
    release_id, published_at,
    count(*) OVER observation AS n_releases
FROM (SELECT DISTINCT * FROM region_releases WHERE obs_date IS NOT NULL)
WINDOW observation AS (PARTITION BY region_id, measure, obs_date)
QUALIFY row_number() OVER (observation ORDER BY published_at DESC, release_id DESC) = 1
