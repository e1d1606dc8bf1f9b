-- Rows dropped or changed by each cleaning stage, per terminal.
-- uses: distinct_readings
WITH raw AS (
    SELECT terminal_id, count(*) AS raw_rows, count(*) - count(ts) AS null_time_rows
    FROM container_readings
    GROUP BY ALL
)
SELECT
    terminal_id,
    raw_rows,
    null_time_rows,
    raw_rows - null_time_rows - count(ts) AS repeated_rows,
    count(ts) AS clean_rows,
    count(ts) FILTER (power_w < 0) AS clipped_power_rows,
    count(ts) FILTER (power_w IS NULL) AS null_power_rows,
    count(ts) FILTER (ts <> date_trunc('hour', ts)) AS off_hour_rows
FROM raw LEFT JOIN distinct_readings USING (terminal_id)
GROUP BY terminal_id, raw_rows, null_time_rows
