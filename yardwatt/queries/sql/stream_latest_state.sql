-- The measures of each terminal's latest hour.
-- uses: hourly_rollup_compact
SELECT terminal_id, ts, power_w, visit_count, ambient_c
FROM hourly_rollup_compact
QUALIFY ts = max(ts) OVER (PARTITION BY terminal_id)
