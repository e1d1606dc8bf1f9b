-- The compact model's inputs for the target times.
-- uses: hourly_rollup_compact, target_times
WITH latest AS (
    SELECT *, avg(power_w) OVER (PARTITION BY terminal_id) AS mean_power_w
    FROM hourly_rollup_compact
    QUALIFY ts = max(ts) OVER (PARTITION BY terminal_id)
)
SELECT
    t.terminal_id,
    t.ts,
    hour(t.ts)::INT AS hour,
    (isodow(t.ts) - 1)::INT AS day_of_week,
    latest.ambient_c,
    latest.visit_count,
    coalesce(d.power_w, mean_power_w) AS power_w_lag_24,
    coalesce(k.power_w, mean_power_w) AS power_w_lag_168
FROM target_times AS t
JOIN latest ON latest.terminal_id = t.terminal_id
LEFT JOIN hourly_rollup_compact AS d
    ON d.terminal_id = t.terminal_id AND d.ts = t.ts - INTERVAL 1 DAY
LEFT JOIN hourly_rollup_compact AS k
    ON k.terminal_id = t.terminal_id AND k.ts = t.ts - INTERVAL 7 DAY
