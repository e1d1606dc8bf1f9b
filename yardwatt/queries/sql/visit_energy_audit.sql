-- Each visit's energy by its hourly reports and by its running meter.
-- uses: clean_readings
WITH stepped AS (
    SELECT *, lag(energy_total_wh IGNORE NULLS) OVER (
        PARTITION BY terminal_id, visit_id ORDER BY ts, energy_total_wh
    ) AS before_wh
    FROM clean_readings
    WHERE visit_id IS NOT NULL
)
SELECT
    terminal_id,
    visit_id,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    date_diff('hour', date_trunc('hour', first_ts), date_trunc('hour', last_ts)) + 1 AS span_hours,
    count(DISTINCT date_trunc('hour', ts)) AS observed_hours,
    sum(energy_wh) / 1000 AS hourly_kwh,
    count(*) FILTER (energy_total_wh < before_wh) AS meter_restarts,
    (
        last(energy_total_wh ORDER BY ts, energy_total_wh) FILTER (energy_total_wh IS NOT NULL)
        + coalesce(sum(before_wh) FILTER (energy_total_wh < before_wh), 0)
    ) / 1000 AS meter_kwh,
    meter_kwh - hourly_kwh AS difference_kwh
FROM stepped
GROUP BY terminal_id, visit_id
