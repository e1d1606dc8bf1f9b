-- Each submission's mean against its terminal's latest 24 loads.
-- uses: parse_submission_rows, hourly_load_kw
WITH forecast AS (
    SELECT submission_id, avg(pred_power_kw) AS forecast_mean_kw
    FROM parse_submission_rows
    GROUP BY ALL
),
recent AS (
    SELECT terminal_id, list_avg(max_by(load_kw, ts, 24)) AS recent_mean_kw
    FROM hourly_load_kw
    GROUP BY ALL
)
SELECT
    submission_id,
    terminal_id,
    forecast_mean_kw,
    recent_mean_kw,
    forecast_mean_kw / nullif(recent_mean_kw, 0) AS scale_ratio
FROM submissions LEFT JOIN forecast USING (submission_id) LEFT JOIN recent USING (terminal_id)
