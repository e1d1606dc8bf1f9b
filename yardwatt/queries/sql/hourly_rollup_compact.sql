-- Five hourly measures of the uncleaned readings.
-- uses: finite_readings
SELECT
    terminal_id,
    date_trunc('hour', ts) AS ts,
    coalesce(sum(power_w), 0) AS power_w,
    count(container_id) AS container_count,
    count(DISTINCT visit_id) AS visit_count,
    avg(ambient_c) AS ambient_c,
    avg(setpoint_c) AS setpoint_c
FROM finite_readings
WHERE ts IS NOT NULL
GROUP BY 1, 2
