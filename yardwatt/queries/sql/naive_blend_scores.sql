-- Every blend's scores over each terminal's last 30 days.
-- uses: naive_residuals
WITH holdout AS (
    SELECT *, unnest(generate_series(0, 100, 10))::INT AS day_weight_pct
    FROM (
        FROM naive_residuals
        QUALIFY ts >= max(ts) OVER (PARTITION BY terminal_id) - INTERVAL 30 DAY
    )
),
trials AS (
    SELECT
        *,
        coalesce(
            (day_weight_pct * day_ago_kw + (100 - day_weight_pct) * week_ago_kw) / 100,
            pred_power_kw
        ) AS point,
        quantile_cont(load_kw, 0.8e0) OVER (PARTITION BY terminal_id, day_weight_pct)
            AS peak_threshold_kw
    FROM holdout
)
SELECT
    terminal_id,
    day_weight_pct,
    count(*) AS hours,
    peak_threshold_kw,
    avg(abs(load_kw - point)) AS mae_all,
    avg(abs(load_kw - point)) FILTER (load_kw >= peak_threshold_kw) AS mae_peak,
    avg(greatest(0.9e0 * (load_kw - 1.1e0 * point), -0.1e0 * (load_kw - 1.1e0 * point)))
        AS pinball_p90,
    0.5e0 * mae_all + 0.3e0 * mae_peak + 0.2e0 * pinball_p90 AS combined_score
FROM trials
GROUP BY terminal_id, day_weight_pct, peak_threshold_kw
