-- Power lagged and averaged by observed rows.
-- uses: hourly_rollup_compact
SELECT
    terminal_id,
    ts,
    power_w,
    lag(power_w, 24) OVER w AS power_row_lag_24,
    lag(power_w, 168) OVER w AS power_row_lag_168,
    date_diff('hour', lag(ts, 24) OVER w, ts) AS hours_back_24,
    date_diff('hour', lag(ts, 168) OVER w, ts) AS hours_back_168,
    CASE WHEN row_number() OVER w > 5 THEN avg(power_w) OVER (w ROWS 5 PRECEDING) END
        AS power_mean_6_rows
FROM hourly_rollup_compact
WINDOW w AS (PARTITION BY terminal_id ORDER BY ts)
