-- The correlation of hourly power with occupancy, temperatures and weather.
-- uses: hourly_rollup, hourly_weather
SELECT
    terminal_id,
    factor,
    count(v) AS hours,
    CASE
        WHEN count(DISTINCT v) > 1 AND count(DISTINCT power_w) FILTER (v IS NOT NULL) > 1
        THEN corr(v, power_w)
    END AS correlation
FROM (
    SELECT *, ambient_c - setpoint_c AS temp_delta_c
    FROM hourly_rollup LEFT JOIN hourly_weather USING (terminal_id, ts)
)
UNPIVOT INCLUDE NULLS (v FOR factor IN (
    container_count, visit_count, customer_count, setpoint_c, ambient_c, return_c, supply_c,
    temp_delta_c, air_temp_c, wind_ms
))
GROUP BY ALL
