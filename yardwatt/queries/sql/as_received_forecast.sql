-- The naive forecast from the readings that had arrived before each target.
-- uses: seasonal_naive_forecast
WITH metered AS (
    SELECT *, unnest([1, 7]) AS days_on FROM container_readings WHERE isfinite(power_w)
),
known AS (
    SELECT
        t.terminal_id,
        t.ts,
        t.pred_power_kw AS hindsight_power_kw,
        sum(power_w) FILTER (received_at < t.ts AND days_on = 1) / 1000 AS d,
        sum(power_w) FILTER (received_at < t.ts AND days_on = 7) / 1000 AS k,
        count(*) FILTER (received_at >= t.ts) AS late_readings
    FROM seasonal_naive_forecast AS t
    LEFT JOIN metered AS r
        ON r.terminal_id = t.terminal_id AND date_trunc('hour', r.ts) + to_days(days_on) = t.ts
    GROUP BY ALL
)
SELECT
    terminal_id,
    ts,
    if(d IS NULL, if(k IS NULL, 'none', 'week'), if(k IS NULL, 'day', 'blend')) AS basis,
    coalesce(0.7e0 * d + 0.3e0 * k, d, k, 0) AS pred_power_kw,
    1.1e0 * pred_power_kw AS pred_p90_kw,
    hindsight_power_kw,
    late_readings
FROM known
