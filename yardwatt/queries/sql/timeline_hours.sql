-- Every hour from a terminal's first reading to its last reading or target.
-- uses: hourly_rollup_compact, target_span
SELECT terminal_id, unnest(generate_series(lo, greatest(hi, last_target), INTERVAL 1 HOUR)) AS ts
FROM (SELECT terminal_id, min(ts) AS lo, max(ts) AS hi FROM hourly_rollup_compact GROUP BY ALL)
LEFT JOIN target_span USING (terminal_id)
