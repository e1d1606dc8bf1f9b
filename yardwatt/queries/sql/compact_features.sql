-- The compact model's complete rows and their split.
-- uses: hourly_rollup_compact
WITH recent AS (
    SELECT *, avg(power_w) OVER six AS power_mean_6, count(*) OVER six AS recent_hours
    FROM hourly_rollup_compact
    WINDOW six AS (PARTITION BY terminal_id ORDER BY ts RANGE INTERVAL 5 HOUR PRECEDING)
)
SELECT
    r.terminal_id,
    r.ts,
    r.power_w,
    hour(r.ts)::INT AS hour,
    (isodow(r.ts) - 1)::INT AS day_of_week,
    r.ambient_c,
    r.visit_count,
    d.power_w AS power_w_lag_24,
    k.power_w AS power_w_lag_168,
    power_mean_6,
    if(r.ts >= max(r.ts) OVER (PARTITION BY r.terminal_id) - INTERVAL 7 DAY, 'validation', 'train')
        AS split
FROM recent AS r
JOIN hourly_rollup_compact AS d ON d.terminal_id = r.terminal_id AND d.ts = r.ts - INTERVAL 1 DAY
JOIN hourly_rollup_compact AS k ON k.terminal_id = r.terminal_id AND k.ts = r.ts - INTERVAL 7 DAY
WHERE recent_hours = 6 AND r.ambient_c IS NOT NULL
