-- The normal range around the forecast, and where the actual load lies.
-- uses: seasonal_naive_forecast, hourly_load_kw
SELECT
    terminal_id,
    ts,
    pred_power_kw,
    0.85e0 * pred_power_kw AS lower_kw,
    1.15e0 * pred_power_kw AS upper_kw,
    load_kw AS actual_kw,
    CASE
        WHEN load_kw IS NULL OR basis = 'none' THEN 'unknown'
        WHEN load_kw > upper_kw + 1e-9 THEN 'above'
        WHEN load_kw < lower_kw - 1e-9 THEN 'below'
        ELSE 'inside'
    END AS status
FROM seasonal_naive_forecast LEFT JOIN hourly_load_kw USING (terminal_id, ts)
