-- Forecast energy and cost per day and in total.
-- uses: seasonal_naive_forecast
SELECT
    terminal_id,
    ts::DATE AS forecast_date,
    count(*) AS hours,
    sum(pred_power_kw) AS energy_kwh,
    0.2e0 * energy_kwh AS cost_eur
FROM seasonal_naive_forecast
WHERE ts = date_trunc('hour', ts)
GROUP BY terminal_id, ROLLUP (forecast_date)
