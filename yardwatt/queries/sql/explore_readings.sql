-- Each terminal's rows, time range and hourly load.
-- uses: hourly_rollup_compact
WITH raw AS (
    SELECT terminal_id, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts
    FROM container_readings
    GROUP BY ALL
)
SELECT
    raw.*,
    count(ts) AS hours,
    avg(power_w) AS mean_power_w,
    max(power_w) AS max_power_w,
    min(power_w) AS min_power_w
FROM raw LEFT JOIN hourly_rollup_compact USING (terminal_id)
GROUP BY ALL
