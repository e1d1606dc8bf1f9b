-- Container sensors minus the weather station, by tier and hour of day.
-- uses: clean_readings, hourly_weather
SELECT
    r.terminal_id,
    stack_tier,
    hour(r.ts)::INT AS hour,
    count(*) AS reading_count,
    avg(ambient_c - air_temp_c) AS mean_bias_c,
    max(ambient_c - air_temp_c) AS max_bias_c
FROM clean_readings AS r
JOIN hourly_weather AS w ON w.terminal_id = r.terminal_id AND w.ts = date_trunc('hour', r.ts)
WHERE ambient_c - air_temp_c IS NOT NULL
GROUP BY ALL
