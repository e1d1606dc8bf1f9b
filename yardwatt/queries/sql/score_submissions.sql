-- The peak-aware score of each valid submission.
-- uses: validate_submissions, forecast_residuals
WITH hours AS (
    SELECT
        * EXCLUDE (terminal_id),
        actual_kw - pred_p90_kw AS shortfall,
        quantile_cont(actual_kw, 0.8e0) OVER (PARTITION BY submission_id) AS peak_threshold_kw
    FROM forecast_residuals
)
SELECT
    submission_id,
    terminal_id,
    team_id,
    count(ts) AS hours,
    peak_threshold_kw,
    avg(abs(residual_kw)) AS mae_all,
    avg(abs(residual_kw)) FILTER (actual_kw >= peak_threshold_kw) AS mae_peak,
    avg(greatest(0.9e0 * shortfall, -0.1e0 * shortfall)) AS pinball_p90,
    0.5e0 * mae_all + 0.3e0 * mae_peak + 0.2e0 * pinball_p90 AS combined_score
FROM submissions LEFT JOIN hours USING (submission_id)
WHERE submission_id IN (SELECT submission_id FROM validate_submissions WHERE is_valid)
GROUP BY submission_id, terminal_id, team_id, peak_threshold_kw
