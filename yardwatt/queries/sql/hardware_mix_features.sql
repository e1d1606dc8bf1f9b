-- Readings, share and power of each controller model per hour.
-- uses: clean_readings
SELECT
    terminal_id,
    ts,
    hardware_type,
    count(*) AS reading_count,
    count(*) / sum(count(*)) OVER (PARTITION BY terminal_id, ts) AS reading_share,
    coalesce(sum(power_w), 0) AS power_w
FROM (SELECT * REPLACE (date_trunc('hour', ts) AS ts) FROM clean_readings)
GROUP BY terminal_id, ts, hardware_type
