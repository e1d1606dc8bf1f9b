-- Mean station weather per terminal and hour, repeats counted once.
SELECT
    terminal_id,
    date_trunc('hour', observed_at) AS ts,
    avg(air_temp_c) AS air_temp_c,
    avg(wind_ms) AS wind_ms
FROM (
    SELECT DISTINCT * REPLACE (
        CASE WHEN isfinite(air_temp_c) THEN air_temp_c END AS air_temp_c,
        CASE WHEN isfinite(wind_ms) THEN wind_ms END AS wind_ms
    )
    FROM weather_observations
    WHERE observed_at IS NOT NULL
)
GROUP BY ALL
