-- The load expected from each hour's controller models.
-- uses: clean_readings
WITH training AS (
    FROM clean_readings WHERE ts < (SELECT max(ts) - INTERVAL 30 DAY FROM clean_readings)
),
codes AS (SELECT hardware_type, avg(power_w) AS code_w FROM training GROUP BY ALL)
SELECT
    terminal_id,
    date_trunc('hour', ts) AS ts,
    count(*) AS reading_count,
    count(*) - count(code_w) AS fallback_count,
    sum(coalesce(code_w, (SELECT avg(power_w) FROM training))) AS expected_power_w
FROM clean_readings LEFT JOIN codes USING (hardware_type)
GROUP BY 1, 2
