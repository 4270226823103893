-- uses: sheet_cells
WITH known AS (
    SELECT w.region_id, w.obs_date AS known_on, r.measure,
        max({'day': r.obs_date, 'at': r.published_at, 'id': r.release_id, 'reading': r.reading})
            AS freshest
    FROM sheet_cells w
    JOIN region_releases r ON r.region_id = w.region_id
        AND r.obs_date <= w.obs_date AND r.published_at::DATE <= w.obs_date
    WHERE w.measure = 'price' AND isfinite(r.reading)
        AND r.measure IN ('price', 'home_value', 'rent', 'inventory')
    GROUP BY ALL
)
SELECT region_id, known_on, measure, freshest.day AS obs_date, freshest.reading AS reading,
    freshest.id AS release_id, (known_on - freshest.day)::INT AS age_days
FROM known
