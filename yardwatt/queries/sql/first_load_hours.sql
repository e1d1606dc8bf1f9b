-- Cleaned power and reading count per hour, without the last seven days of arrivals.
-- uses: finite_readings
SELECT
    terminal_id,
    date_trunc('hour', ts) AS ts,
    coalesce(sum(power_w) FILTER (power_w > 0), 0) AS power_w,
    count(*) AS readings
FROM (
    SELECT DISTINCT * EXCLUDE (received_at)
    FROM finite_readings
    WHERE ts IS NOT NULL
        AND received_at < (SELECT max(received_at) - INTERVAL 7 DAY FROM container_readings)
)
GROUP BY 1, 2
