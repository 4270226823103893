SELECT release_id, region_id, measure, obs_date, reason, count(*) AS n_copies
FROM (
    SELECT *, CASE
        WHEN obs_date IS NULL THEN 'no_date'
        WHEN measure NOT IN ('price', 'home_value', 'rent', 'inventory') THEN 'unknown_measure'
        WHEN measure = 'price' AND dayofweek(obs_date) <> 6 THEN 'off_calendar'
        WHEN measure <> 'price' AND obs_date <> last_day(obs_date) THEN 'off_calendar'
        WHEN NOT isfinite(reading) OR reading < 0 THEN 'bad_reading'
        WHEN published_at::DATE < obs_date THEN 'too_early'
    END AS reason
    FROM region_releases
)
WHERE reason IS NOT NULL
GROUP BY ALL
