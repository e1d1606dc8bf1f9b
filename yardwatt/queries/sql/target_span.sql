-- Each terminal's first and last valid target.
-- uses: target_times
SELECT terminal_id, min(ts) AS first_target, max(ts) AS last_target FROM target_times GROUP BY ALL
