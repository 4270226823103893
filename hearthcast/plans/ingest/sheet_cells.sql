-- Every cell of the four sheets, with its region's metadata.
SELECT region_id, region_name, size_rank, measure,
    strptime(heading, 'd_%Y_%m_%d')::DATE AS obs_date,
    CASE WHEN isfinite(cell) THEN cell END AS reading
FROM (
    SELECT 'price' AS measure, region_id, region_name, size_rank, heading, cell
    FROM price_sheet UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS('^d_')))
    UNION ALL
    SELECT 'home_value' AS measure, region_id, region_name, size_rank, heading, cell
    FROM value_sheet UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS('^d_')))
    UNION ALL
    SELECT 'rent' AS measure, region_id, region_name, size_rank, heading, cell
    FROM rent_sheet UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS('^d_')))
    UNION ALL
    SELECT 'inventory' AS measure, region_id, region_name, size_rank, heading, cell
    FROM inventory_sheet UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS('^d_')))
)
