-- The main model's features without look-ahead.
-- uses: hourly_rollup, timeline_hours, calendar, target_times, target_span
WITH bounds AS (
    SELECT
        terminal_id,
        quantile_cont(setpoint_c, [0.001e0, 0.999e0]) AS setpoint_c_q,
        quantile_cont(ambient_c, [0.001e0, 0.999e0]) AS ambient_c_q,
        quantile_cont(return_c, [0.001e0, 0.999e0]) AS return_c_q,
        quantile_cont(supply_c, [0.001e0, 0.999e0]) AS supply_c_q
    FROM hourly_rollup LEFT JOIN target_span USING (terminal_id)
    WHERE first_target IS NULL OR ts < first_target
    GROUP BY ALL
),
clipped AS (
    SELECT * REPLACE (
        if(setpoint_c IS NULL, NULL, least(greatest(setpoint_c, setpoint_c_q[1]), setpoint_c_q[2]))
            AS setpoint_c,
        if(ambient_c IS NULL, NULL, least(greatest(ambient_c, ambient_c_q[1]), ambient_c_q[2]))
            AS ambient_c,
        if(return_c IS NULL, NULL, least(greatest(return_c, return_c_q[1]), return_c_q[2]))
            AS return_c,
        if(supply_c IS NULL, NULL, least(greatest(supply_c, supply_c_q[1]), supply_c_q[2]))
            AS supply_c
    )
    FROM hourly_rollup LEFT JOIN bounds USING (terminal_id)
),
carried AS (
    SELECT
        terminal_id,
        ts,
        power_w,
        last_value(setpoint_c IGNORE NULLS) OVER w AS setpoint_c,
        last_value(ambient_c IGNORE NULLS) OVER w AS ambient_c,
        last_value(return_c IGNORE NULLS) OVER w AS return_c,
        last_value(supply_c IGNORE NULLS) OVER w AS supply_c,
        last_value(container_count IGNORE NULLS) OVER w AS container_count,
        last_value(visit_count IGNORE NULLS) OVER w AS visit_count,
        last_value(customer_count IGNORE NULLS) OVER w AS customer_count
    FROM timeline_hours LEFT JOIN clipped USING (terminal_id, ts)
    WINDOW w AS (PARTITION BY terminal_id ORDER BY ts)
),
features AS (
    SELECT
        terminal_id,
        ts,
        power_w,
        calendar.* EXCLUDE (ts),
        lag(power_w, 24) OVER w AS power_w_lag_24,
        lag(power_w, 48) OVER w AS power_w_lag_48,
        lag(power_w, 168) OVER w AS power_w_lag_168,
        lag(setpoint_c, 24) OVER w AS setpoint_c_lag_24,
        lag(ambient_c, 24) OVER w AS ambient_c_lag_24,
        lag(return_c, 24) OVER w AS return_c_lag_24,
        lag(supply_c, 24) OVER w AS supply_c_lag_24,
        lag(container_count, 24) OVER w AS container_count_lag_24,
        lag(visit_count, 24) OVER w AS visit_count_lag_24,
        lag(customer_count, 24) OVER w AS customer_count_lag_24,
        CASE WHEN count(power_w) OVER d >= 6 THEN avg(power_w) OVER d END AS power_roll_mean_24,
        CASE WHEN count(power_w) OVER d >= 6 THEN stddev(power_w) OVER d END AS power_roll_std_24,
        CASE WHEN count(power_w) OVER k >= 24 THEN avg(power_w) OVER k END AS power_roll_mean_168,
        ambient_c_lag_24 - setpoint_c_lag_24 AS temp_delta_lag_24
    FROM carried JOIN calendar USING (ts)
    WINDOW
        w AS (PARTITION BY terminal_id ORDER BY ts),
        d AS (w ROWS BETWEEN 47 PRECEDING AND 24 PRECEDING),
        k AS (w ROWS BETWEEN 191 PRECEDING AND 24 PRECEDING)
),
roles AS (
    SELECT
        features.*,
        CASE
            WHEN target_times.ts IS NOT NULL THEN 'target'
            WHEN features.ts >= first_target THEN 'unused'
            WHEN power_w + power_w_lag_168 + ambient_c_lag_24 + setpoint_c_lag_24 IS NULL
                THEN 'unused'
            ELSE 'train'
        END AS row_role
    FROM features
    LEFT JOIN target_times USING (terminal_id, ts)
    LEFT JOIN target_span USING (terminal_id)
),
peaks AS (
    SELECT terminal_id, row_role, quantile_cont(power_w, 0.8e0) AS peak_w
    FROM roles
    WHERE row_role = 'train'
    GROUP BY ALL
)
SELECT roles.*, 1 + (power_w >= peak_w)::DOUBLE AS sample_weight
FROM roles LEFT JOIN peaks USING (terminal_id, row_role)
