-- uses: unpivot_sheets
SELECT *, if(reading > local_median, 'high', 'low') AS reason
FROM (
    SELECT *, median(reading) OVER (
        PARTITION BY region_id, measure ORDER BY obs_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING
    ) AS local_median
    FROM unpivot_sheets
    WHERE measure <> 'inventory' AND reading IS NOT NULL
)
WHERE local_median > 0 AND (reading > 3 * local_median OR 3 * reading < local_median)
