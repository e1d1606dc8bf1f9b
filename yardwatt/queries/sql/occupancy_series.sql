-- The container count of every hour, carried through outages.
-- uses: observed_span_hours, hourly_rollup
SELECT grid.terminal_id, grid.ts, container_count, seen.ts = grid.ts AS observed
FROM observed_span_hours AS grid
ASOF JOIN hourly_rollup AS seen ON grid.terminal_id = seen.terminal_id AND grid.ts >= seen.ts
