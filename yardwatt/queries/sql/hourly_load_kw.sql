-- The uncleaned load of every hour that has a finite power reading.
SELECT
    terminal_id,
    date_trunc('hour', ts) AS ts,
    sum(power_w) / 1000 AS load_kw,
    count(*) AS reading_count
FROM container_readings
WHERE ts IS NOT NULL AND isfinite(power_w)
GROUP BY 1, 2
