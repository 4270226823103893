-- uses: predictor_values
WITH used AS (FROM predictor_values WHERE is_complete AND fold IS NOT NULL)
SELECT region_id, a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_rows,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
        THEN corr(a.value, b.value) END AS pearson_r
FROM used a JOIN used b USING (region_id, obs_date)
WHERE a.feature < b.feature
GROUP BY ALL
