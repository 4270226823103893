-- Each national figure once, on the date from which it counts.
SELECT DISTINCT series,
    obs_date + CASE series WHEN 'unrate' THEN 0 ELSE 2 END AS obs_date,
    CASE WHEN isfinite(reading) THEN reading END AS reading
FROM macro_series
WHERE series IN ('interest', 'vacancy', 'cpi', 'unrate')
