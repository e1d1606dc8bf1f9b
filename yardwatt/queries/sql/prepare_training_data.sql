-- The filled timeline with every feature.
-- uses: filled_timeline, calendar
SELECT
    *,
    lag(power_w, 24) OVER w AS power_w_lag_24,
    lag(power_w, 48) OVER w AS power_w_lag_48,
    lag(power_w, 168) OVER w AS power_w_lag_168,
    lag(setpoint_c, 24) OVER w AS setpoint_c_lag_24,
    lag(setpoint_c, 48) OVER w AS setpoint_c_lag_48,
    lag(setpoint_c, 168) OVER w AS setpoint_c_lag_168,
    lag(ambient_c, 24) OVER w AS ambient_c_lag_24,
    lag(ambient_c, 48) OVER w AS ambient_c_lag_48,
    lag(ambient_c, 168) OVER w AS ambient_c_lag_168,
    lag(return_c, 24) OVER w AS return_c_lag_24,
    lag(return_c, 48) OVER w AS return_c_lag_48,
    lag(return_c, 168) OVER w AS return_c_lag_168,
    lag(supply_c, 24) OVER w AS supply_c_lag_24,
    lag(supply_c, 48) OVER w AS supply_c_lag_48,
    lag(supply_c, 168) OVER w AS supply_c_lag_168,
    lag(container_count, 24) OVER w AS container_count_lag_24,
    lag(container_count, 48) OVER w AS container_count_lag_48,
    lag(container_count, 168) OVER w AS container_count_lag_168,
    lag(visit_count, 24) OVER w AS visit_count_lag_24,
    lag(visit_count, 48) OVER w AS visit_count_lag_48,
    lag(visit_count, 168) OVER w AS visit_count_lag_168,
    lag(customer_count, 24) OVER w AS customer_count_lag_24,
    lag(customer_count, 48) OVER w AS customer_count_lag_48,
    lag(customer_count, 168) OVER w AS customer_count_lag_168,
    CASE WHEN count(power_w) OVER d >= 6 THEN avg(power_w) OVER d END AS power_roll_mean_24,
    CASE WHEN count(power_w) OVER d >= 6 THEN stddev(power_w) OVER d END AS power_roll_std_24,
    CASE WHEN count(power_w) OVER k >= 24 THEN avg(power_w) OVER k END AS power_roll_mean_168,
    power_w - power_w_lag_24 AS power_diff_24,
    ambient_c_lag_24 - setpoint_c_lag_24 AS temp_delta_lag_24
FROM filled_timeline JOIN calendar USING (ts)
WINDOW
    w AS (PARTITION BY terminal_id ORDER BY ts),
    d AS (w ROWS BETWEEN 47 PRECEDING AND 24 PRECEDING),
    k AS (w ROWS BETWEEN 191 PRECEDING AND 24 PRECEDING)
