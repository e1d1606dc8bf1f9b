-- Hourly mean temperatures clipped to their terminal's extreme quantiles.
-- uses: hourly_rollup
WITH bounds AS (
    SELECT
        terminal_id,
        quantile_cont(setpoint_c, [0.001e0, 0.999e0]) AS setpoint_c_q,
        quantile_cont(ambient_c, [0.001e0, 0.999e0]) AS ambient_c_q,
        quantile_cont(return_c, [0.001e0, 0.999e0]) AS return_c_q,
        quantile_cont(supply_c, [0.001e0, 0.999e0]) AS supply_c_q
    FROM hourly_rollup
    GROUP BY ALL
)
SELECT
    terminal_id,
    ts,
    power_w,
    if(setpoint_c IS NULL, NULL, least(greatest(setpoint_c, setpoint_c_q[1]), setpoint_c_q[2]))
        AS setpoint_c,
    if(ambient_c IS NULL, NULL, least(greatest(ambient_c, ambient_c_q[1]), ambient_c_q[2]))
        AS ambient_c,
    if(return_c IS NULL, NULL, least(greatest(return_c, return_c_q[1]), return_c_q[2]))
        AS return_c,
    if(supply_c IS NULL, NULL, least(greatest(supply_c, supply_c_q[1]), supply_c_q[2]))
        AS supply_c
FROM hourly_rollup JOIN bounds USING (terminal_id)
