-- Submitted predictions for target hours beside the actual load.
-- uses: parse_submission_rows, target_times, hourly_load_kw
SELECT
    submission_id,
    terminal_id,
    ts,
    load_kw AS actual_kw,
    pred_power_kw,
    pred_p90_kw,
    load_kw - pred_power_kw AS residual_kw
FROM submissions
JOIN parse_submission_rows USING (submission_id)
JOIN target_times USING (terminal_id, ts)
JOIN hourly_load_kw USING (terminal_id, ts)
WHERE pred_power_kw IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY submission_id, ts ORDER BY line_no) = 1
