-- uses: regional_correlations
WITH RECURSIVE links AS (
    SELECT region_id, unnest([feature_a, feature_b]) AS feature,
        unnest([feature_b, feature_a]) AS other, abs(pearson_r) >= 0.9 AS is_strong
    FROM regional_correlations
),
connected AS (
    SELECT DISTINCT region_id, feature, feature AS other FROM links
    UNION
    SELECT c.region_id, c.feature, l.other
    FROM connected c JOIN links l ON l.region_id = c.region_id AND l.feature = c.other
    WHERE l.is_strong
)
SELECT region_id, feature, min(other) AS group_name, count(*)::INT AS group_size
FROM connected
GROUP BY ALL
