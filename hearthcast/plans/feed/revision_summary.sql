WITH releases AS (
    SELECT DISTINCT * FROM region_releases WHERE obs_date IS NOT NULL AND isfinite(reading)
),
observations AS (
    SELECT region_id, measure, obs_date, list(reading ORDER BY published_at, release_id) AS prints
    FROM releases
    GROUP BY ALL
)
SELECT region_id, measure, count(*) AS n_observations,
    sum(len(prints))::BIGINT AS n_releases,
    sum(len(list_filter(range(1, len(prints)), lambda i: prints[i] <> prints[i + 1])))::BIGINT
        AS n_changes,
    count(*) FILTER (prints[1] <> prints[-1]) AS n_revised,
    max(abs(prints[-1] / nullif(prints[1], 0) - 1)) AS max_revision
FROM observations
GROUP BY ALL
