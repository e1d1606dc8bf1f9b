-- The label and default features of the rows with enough history.
-- uses: prepare_training_data
SELECT
    terminal_id, ts, power_w,
    hour, day_of_week, month, day_of_year, is_weekend, hour_sin, hour_cos, doy_sin, doy_cos,
    power_w_lag_24, power_w_lag_48, power_w_lag_168,
    setpoint_c_lag_24, ambient_c_lag_24, return_c_lag_24, supply_c_lag_24,
    container_count_lag_24, visit_count_lag_24, customer_count_lag_24,
    power_roll_mean_24, power_roll_std_24, power_roll_mean_168, power_diff_24, temp_delta_lag_24
FROM prepare_training_data
WHERE power_w + power_w_lag_168 + ambient_c_lag_24 + setpoint_c_lag_24 IS NOT NULL
