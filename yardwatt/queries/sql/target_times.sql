-- The distinct valid target times of each terminal.
-- uses: parse_targets
SELECT DISTINCT terminal_id, ts FROM parse_targets WHERE ts IS NOT NULL
