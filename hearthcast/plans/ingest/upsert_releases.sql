-- uses: unpivot_sheets, current_series
SELECT region_id, measure, obs_date,
    CASE WHEN r.release_id IS NULL THEN s.reading ELSE r.reading END AS reading,
    r.release_id,
    CASE
        WHEN s.region_id IS NULL THEN 'inserted'
        WHEN r.release_id IS NULL THEN 'kept'
        WHEN r.reading IS NOT DISTINCT FROM s.reading THEN 'confirmed'
        ELSE 'updated'
    END AS status
FROM unpivot_sheets s
FULL JOIN (
    SELECT * FROM current_series WHERE measure IN ('price', 'home_value', 'rent', 'inventory')
) r USING (region_id, measure, obs_date)
