-- How often each submission breaks each rule.
-- uses: parse_submission_rows, target_times
WITH missing AS (
    SELECT submission_id, count(*) AS targets
    FROM submissions
    JOIN target_times USING (terminal_id)
    ANTI JOIN parse_submission_rows USING (submission_id, ts)
    GROUP BY ALL
)
SELECT
    s.submission_id,
    s.terminal_id,
    coalesce(missing.targets, 0) AS missing_targets,
    count(line_no) - count(t.ts) AS extra_lines,
    count(l.ts) - count(DISTINCT l.ts) AS duplicate_lines,
    count(line_no) FILTER (pred_power_kw IS NULL OR pred_p90_kw IS NULL) AS non_numeric_lines,
    count(*) FILTER (pred_power_kw < 0 OR pred_p90_kw < 0) AS negative_lines,
    count(*) FILTER (pred_p90_kw < pred_power_kw) AS crossed_lines,
    missing_targets + extra_lines + duplicate_lines
        + non_numeric_lines + negative_lines + crossed_lines = 0 AS is_valid
FROM submissions AS s
LEFT JOIN missing USING (submission_id)
LEFT JOIN parse_submission_rows AS l USING (submission_id)
LEFT JOIN target_times AS t ON t.terminal_id = s.terminal_id AND t.ts = l.ts
GROUP BY 1, 2, 3
