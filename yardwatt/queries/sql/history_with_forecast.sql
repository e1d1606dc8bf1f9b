-- The latest 168 observed hours and the forecast.
-- uses: seasonal_naive_forecast, hourly_load_kw
SELECT terminal_id, 'history' AS kind, ts, load_kw AS power_kw
FROM hourly_load_kw
QUALIFY row_number() OVER (PARTITION BY terminal_id ORDER BY ts DESC) <= 168
UNION ALL
SELECT terminal_id, 'forecast', ts, pred_power_kw FROM seasonal_naive_forecast
