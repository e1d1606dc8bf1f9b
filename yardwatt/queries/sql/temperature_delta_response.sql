-- Per controller model, the line of power on ambient minus set point.
-- uses: clean_readings
SELECT
    hardware_type,
    count(*) AS reading_count,
    avg(power_w) AS mean_power_w,
    avg(delta) AS mean_delta_c,
    CASE WHEN count(DISTINCT delta) > 1 THEN regr_slope(power_w, delta) END AS slope_w_per_c,
    CASE WHEN count(DISTINCT delta) > 1 THEN regr_intercept(power_w, delta) END AS intercept_w,
    CASE
        WHEN count(DISTINCT delta) > 1 AND count(DISTINCT power_w) > 1 THEN corr(power_w, delta)
    END AS correlation
FROM (SELECT *, ambient_c - setpoint_c AS delta FROM clean_readings)
WHERE power_w + delta IS NOT NULL
GROUP BY ALL
