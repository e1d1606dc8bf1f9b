-- The backtest's features, split and weights.
-- uses: hourly_rollup_compact, observed_span_hours, calendar
WITH carried AS (
    SELECT
        terminal_id,
        ts,
        power_w,
        last_value(container_count IGNORE NULLS) OVER w AS container_count,
        last_value(ambient_c IGNORE NULLS) OVER w AS ambient_c,
        last_value(setpoint_c IGNORE NULLS) OVER w AS setpoint_c
    FROM observed_span_hours LEFT JOIN hourly_rollup_compact USING (terminal_id, ts)
    WINDOW w AS (PARTITION BY terminal_id ORDER BY ts)
),
features AS (
    SELECT
        terminal_id, ts, power_w, hour, day_of_week, month, day_of_year,
        lag(power_w, 24) OVER w AS power_w_lag_24,
        lag(power_w, 48) OVER w AS power_w_lag_48,
        lag(power_w, 168) OVER w AS power_w_lag_168,
        lag(container_count, 24) OVER w AS container_count_lag_24,
        lag(ambient_c, 24) OVER w AS ambient_c_lag_24,
        lag(setpoint_c, 24) OVER w AS setpoint_c_lag_24,
        ambient_c_lag_24 - setpoint_c_lag_24 AS temp_delta_lag_24,
        CASE WHEN count(power_w) OVER d = 24 THEN avg(power_w) OVER d END AS power_roll_mean_24
    FROM carried JOIN calendar USING (ts)
    WINDOW
        w AS (PARTITION BY terminal_id ORDER BY ts),
        d AS (w ROWS BETWEEN 47 PRECEDING AND 24 PRECEDING)
),
labelled AS (
    SELECT
        *,
        if(ts >= max(ts) OVER (PARTITION BY terminal_id) - INTERVAL 30 DAY, 'validation', 'train')
            AS split
    FROM features
    WHERE power_w + power_w_lag_168 IS NOT NULL
),
peaks AS (
    SELECT terminal_id, split, quantile_cont(power_w, 0.8e0) AS peak_w
    FROM labelled
    WHERE split = 'train'
    GROUP BY ALL
)
SELECT labelled.*, 1 + (power_w >= peak_w)::DOUBLE AS sample_weight
FROM labelled LEFT JOIN peaks USING (terminal_id, split)
