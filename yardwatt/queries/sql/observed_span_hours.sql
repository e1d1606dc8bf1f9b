-- Every hour from a terminal's first reading to its last.
-- uses: hourly_rollup_compact
SELECT terminal_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
FROM hourly_rollup_compact
GROUP BY terminal_id
