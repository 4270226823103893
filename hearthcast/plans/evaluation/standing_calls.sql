-- Each model's last valid call per region and date.
SELECT model_name, region_id, obs_date, forecast_id, p_up
FROM forecast_log
WHERE p_up BETWEEN 0 AND 1
QUALIFY row_number() OVER (
    PARTITION BY model_name, region_id, obs_date ORDER BY issued_at DESC, forecast_id DESC) = 1
