-- The naive forecast with a margin from the 30 days before the targets.
-- uses: seasonal_naive_forecast, naive_residuals, target_span
WITH margins AS (
    SELECT
        terminal_id,
        greatest(quantile_cont(residual_kw, 0.9e0), 0) AS margin_kw,
        count(*) AS hours
    FROM naive_residuals JOIN target_span USING (terminal_id)
    WHERE basis <> 'none' AND ts < first_target AND ts >= first_target - INTERVAL 30 DAY
    GROUP BY ALL
)
SELECT
    terminal_id,
    ts,
    pred_power_kw,
    coalesce(pred_power_kw + margin_kw, pred_p90_kw) AS pred_p90_kw,
    margin_kw,
    coalesce(hours, 0) AS calibration_hours
FROM seasonal_naive_forecast LEFT JOIN margins USING (terminal_id)
