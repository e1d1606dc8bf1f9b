-- The telemetry with NaN and infinite numbers as null.
SELECT * REPLACE (
    CASE WHEN isfinite(power_w) THEN power_w END AS power_w,
    CASE WHEN isfinite(energy_wh) THEN energy_wh END AS energy_wh,
    CASE WHEN isfinite(energy_total_wh) THEN energy_total_wh END AS energy_total_wh,
    CASE WHEN isfinite(setpoint_c) THEN setpoint_c END AS setpoint_c,
    CASE WHEN isfinite(ambient_c) THEN ambient_c END AS ambient_c,
    CASE WHEN isfinite(return_c) THEN return_c END AS return_c,
    CASE WHEN isfinite(supply_c) THEN supply_c END AS supply_c,
    CASE WHEN isfinite(stack_tier) THEN stack_tier END AS stack_tier
)
FROM container_readings
