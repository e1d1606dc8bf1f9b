-- The forecast hours that may reach their terminal's peak level.
-- uses: seasonal_naive_forecast, hourly_load_kw, target_span
WITH thresholds AS (
    SELECT terminal_id, quantile_cont(load_kw, 0.8e0) AS peak_threshold_kw
    FROM hourly_load_kw JOIN target_span USING (terminal_id)
    WHERE ts < first_target
    GROUP BY ALL
)
SELECT
    terminal_id,
    ts,
    pred_power_kw,
    pred_p90_kw,
    peak_threshold_kw,
    if(round(pred_power_kw, 6) >= round(peak_threshold_kw, 6), 'likely', 'possible') AS risk,
    row_number() OVER (
        PARTITION BY terminal_id, ts::DATE ORDER BY round(pred_power_kw, 6) DESC, ts
    )::INT AS day_rank
FROM seasonal_naive_forecast JOIN thresholds USING (terminal_id)
WHERE basis <> 'none' AND round(pred_p90_kw, 6) >= round(peak_threshold_kw, 6)
