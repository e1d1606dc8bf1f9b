-- The thirteen hourly measures of the cleaned readings.
-- uses: clean_readings
SELECT
    terminal_id,
    date_trunc('hour', ts) AS ts,
    coalesce(sum(power_w), 0) AS power_w,
    count(container_id) AS container_count,
    count(DISTINCT visit_id) AS visit_count,
    count(DISTINCT customer_id) AS customer_count,
    avg(setpoint_c) AS setpoint_c,
    avg(ambient_c) AS ambient_c,
    avg(return_c) AS return_c,
    avg(supply_c) AS supply_c,
    stddev_samp(setpoint_c) AS setpoint_c_std,
    stddev_samp(ambient_c) AS ambient_c_std,
    stddev_samp(return_c) AS return_c_std,
    stddev_samp(supply_c) AS supply_c_std,
    avg(power_w) AS power_per_container
FROM clean_readings
GROUP BY 1, 2
