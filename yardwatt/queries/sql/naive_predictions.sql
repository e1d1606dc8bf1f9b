-- The naive forecast of every target, every observed hour and the hours ahead.
-- uses: hourly_load_kw, target_times, hours_ahead
SELECT
    t.terminal_id,
    t.ts,
    d.load_kw AS day_ago_kw,
    k.load_kw AS week_ago_kw,
    CASE
        WHEN d.ts IS NULL THEN if(k.ts IS NULL, 'none', 'week')
        ELSE if(k.ts IS NULL, 'day', 'blend')
    END AS basis,
    coalesce(0.7e0 * d.load_kw + 0.3e0 * k.load_kw, d.load_kw, k.load_kw, 0) AS pred_power_kw,
    1.1e0 * pred_power_kw AS pred_p90_kw
FROM (
    FROM target_times
    UNION SELECT terminal_id, ts FROM hourly_load_kw
    UNION SELECT terminal_id, ts FROM hours_ahead
) AS t
LEFT JOIN hourly_load_kw AS d ON d.terminal_id = t.terminal_id AND d.ts = t.ts - INTERVAL 1 DAY
LEFT JOIN hourly_load_kw AS k ON k.terminal_id = t.terminal_id AND k.ts = t.ts - INTERVAL 7 DAY
