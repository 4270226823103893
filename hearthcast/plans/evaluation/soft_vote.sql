-- uses: standing_calls
SELECT region_id, obs_date, f.p_up AS p_forest, b.p_up AS p_booster,
    (f.p_up + b.p_up) / 2 AS p_up,
    ((f.p_up + b.p_up) / 2 >= 0.5)::INT AS prediction,
    (f.p_up > 0.5) = (b.p_up > 0.5) AS members_agree
FROM standing_calls f JOIN standing_calls b USING (region_id, obs_date)
WHERE f.model_name = 'desk_forest' AND b.model_name = 'desk_booster'
