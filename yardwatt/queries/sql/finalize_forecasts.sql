-- One floored, rounded row per submission and target.
-- uses: parse_submission_rows, target_times
WITH chosen AS (
    SELECT submission_id, ts, greatest(pred_power_kw, 0) AS point, pred_p90_kw AS p90
    FROM parse_submission_rows
    WHERE pred_power_kw IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY submission_id, ts ORDER BY line_no) = 1
)
SELECT
    submission_id,
    ts,
    strftime(ts, '%Y-%m-%dT%H:%M:%SZ') AS timestamp_utc,
    round(point, 6) AS pred_power_kw,
    round(if(p90 IS NULL, 1.1e0 * point, greatest(p90, 1.05e0 * point)), 6) AS pred_p90_kw
FROM submissions JOIN target_times USING (terminal_id) LEFT JOIN chosen USING (submission_id, ts)
