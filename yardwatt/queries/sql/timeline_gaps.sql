-- The runs of missing hours between observed ones.
-- uses: hourly_rollup
SELECT
    earlier.terminal_id,
    earlier.ts + INTERVAL 1 HOUR AS gap_start,
    later.ts - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', earlier.ts, later.ts) - 1 AS missing_hours,
    earlier.power_w AS power_before_w,
    later.power_w AS power_after_w
FROM hourly_rollup AS earlier
ASOF JOIN hourly_rollup AS later
    ON earlier.terminal_id = later.terminal_id AND earlier.ts < later.ts
WHERE missing_hours > 0
