-- The gap-free timeline with interpolated temperatures and carried counts.
-- uses: timeline_hours, hourly_rollup, winsorize_temperatures
WITH temperatures AS (
    FROM (FROM timeline_hours LEFT JOIN winsorize_temperatures USING (terminal_id, ts))
    UNPIVOT INCLUDE NULLS (v FOR measure IN (setpoint_c, ambient_c, return_c, supply_c))
),
neighbours AS (
    SELECT
        *,
        last_value(v IGNORE NULLS) OVER past AS v0,
        last_value(v IGNORE NULLS) OVER future AS v1,
        max(epoch(ts)) FILTER (v IS NOT NULL) OVER past AS t0,
        min(epoch(ts)) FILTER (v IS NOT NULL) OVER future AS t1
    FROM temperatures
    WINDOW
        past AS (PARTITION BY terminal_id, measure ORDER BY ts),
        future AS (PARTITION BY terminal_id, measure ORDER BY ts DESC)
),
bridged AS (
    SELECT *, coalesce(v, v0 + (v1 - v0) * (epoch(ts) - t0) / (t1 - t0), v0, v1) AS filled
    FROM neighbours
),
wide AS (
    SELECT
        terminal_id,
        ts,
        max(filled) FILTER (measure = 'setpoint_c') AS setpoint_c,
        max(filled) FILTER (measure = 'ambient_c') AS ambient_c,
        max(filled) FILTER (measure = 'return_c') AS return_c,
        max(filled) FILTER (measure = 'supply_c') AS supply_c
    FROM bridged
    GROUP BY ALL
)
SELECT
    terminal_id,
    ts,
    power_w,
    coalesce(
        last_value(container_count IGNORE NULLS) OVER past,
        last_value(container_count IGNORE NULLS) OVER future
    ) AS container_count,
    coalesce(
        last_value(visit_count IGNORE NULLS) OVER past,
        last_value(visit_count IGNORE NULLS) OVER future
    ) AS visit_count,
    coalesce(
        last_value(customer_count IGNORE NULLS) OVER past,
        last_value(customer_count IGNORE NULLS) OVER future
    ) AS customer_count,
    wide.setpoint_c, wide.ambient_c, wide.return_c, wide.supply_c,
    setpoint_c_std, ambient_c_std, return_c_std, supply_c_std,
    coalesce(
        last_value(power_per_container IGNORE NULLS) OVER past,
        last_value(power_per_container IGNORE NULLS) OVER future
    ) AS power_per_container
FROM wide LEFT JOIN hourly_rollup USING (terminal_id, ts)
WINDOW
    past AS (PARTITION BY terminal_id ORDER BY ts),
    future AS (PARTITION BY terminal_id ORDER BY ts DESC)
