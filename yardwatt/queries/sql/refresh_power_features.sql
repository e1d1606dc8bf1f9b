-- The power features, compared with those of the first load.
-- uses: hourly_rollup, first_load_hours
WITH versions AS (
    SELECT 'first' AS version, terminal_id, ts, power_w FROM first_load_hours
    UNION ALL SELECT 'final', terminal_id, ts, power_w FROM hourly_rollup
),
grid AS (
    SELECT version, terminal_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM versions
    GROUP BY version, terminal_id
),
features AS (
    SELECT
        *,
        lag(power_w, 24) OVER w AS power_w_lag_24,
        lag(power_w, 48) OVER w AS power_w_lag_48,
        lag(power_w, 168) OVER w AS power_w_lag_168,
        CASE WHEN count(power_w) OVER d >= 6 THEN avg(power_w) OVER d END AS power_roll_mean_24,
        CASE WHEN count(power_w) OVER d >= 6 THEN stddev(power_w) OVER d END AS power_roll_std_24,
        CASE WHEN count(power_w) OVER k >= 24 THEN avg(power_w) OVER k END AS power_roll_mean_168,
        [
            power_w, power_w_lag_24, power_w_lag_48, power_w_lag_168,
            power_roll_mean_24, power_roll_std_24, power_roll_mean_168
        ] AS figures
    FROM grid LEFT JOIN versions USING (version, terminal_id, ts)
    WINDOW
        w AS (PARTITION BY version, terminal_id ORDER BY ts),
        d AS (w ROWS BETWEEN 47 PRECEDING AND 24 PRECEDING),
        k AS (w ROWS BETWEEN 191 PRECEDING AND 24 PRECEDING)
)
SELECT
    later.* EXCLUDE (version, figures),
    CASE
        WHEN earlier.version IS NULL THEN 'inserted'
        WHEN list_bool_or([
            coalesce(abs(pair[1] - pair[2]) > 1e-6, pair[1] IS DISTINCT FROM pair[2])
            FOR pair IN list_zip(earlier.figures, later.figures)
        ]) THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM (FROM features WHERE version = 'final') AS later
LEFT JOIN (FROM features WHERE version = 'first') AS earlier USING (terminal_id, ts)
