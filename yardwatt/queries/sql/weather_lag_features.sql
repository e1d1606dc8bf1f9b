-- Station weather on the timeline, now and as last known one, two and seven days before.
-- uses: hourly_weather, timeline_hours
WITH air AS (FROM hourly_weather WHERE air_temp_c IS NOT NULL),
wind AS (FROM hourly_weather WHERE wind_ms IS NOT NULL)
SELECT
    t.terminal_id,
    t.ts,
    own.air_temp_c,
    own.wind_ms,
    air24.air_temp_c AS air_temp_c_lag_24,
    air48.air_temp_c AS air_temp_c_lag_48,
    air168.air_temp_c AS air_temp_c_lag_168,
    wind24.wind_ms AS wind_ms_lag_24,
    wind48.wind_ms AS wind_ms_lag_48,
    wind168.wind_ms AS wind_ms_lag_168
FROM timeline_hours AS t
LEFT JOIN hourly_weather AS own ON own.terminal_id = t.terminal_id AND own.ts = t.ts
ASOF LEFT JOIN air AS air24
    ON t.terminal_id = air24.terminal_id AND t.ts - INTERVAL 24 HOUR >= air24.ts
ASOF LEFT JOIN air AS air48
    ON t.terminal_id = air48.terminal_id AND t.ts - INTERVAL 48 HOUR >= air48.ts
ASOF LEFT JOIN air AS air168
    ON t.terminal_id = air168.terminal_id AND t.ts - INTERVAL 168 HOUR >= air168.ts
ASOF LEFT JOIN wind AS wind24
    ON t.terminal_id = wind24.terminal_id AND t.ts - INTERVAL 24 HOUR >= wind24.ts
ASOF LEFT JOIN wind AS wind48
    ON t.terminal_id = wind48.terminal_id AND t.ts - INTERVAL 48 HOUR >= wind48.ts
ASOF LEFT JOIN wind AS wind168
    ON t.terminal_id = wind168.terminal_id AND t.ts - INTERVAL 168 HOUR >= wind168.ts
