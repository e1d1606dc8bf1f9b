-- The change in load since the day before, by visits that arrived, left and stayed.
-- uses: clean_readings, hourly_rollup
WITH visit_hours AS (
    SELECT terminal_id, date_trunc('hour', ts) AS ts, visit_id, coalesce(sum(power_w), 0) AS watts
    FROM clean_readings
    GROUP BY 1, 2, 3
),
compared AS (
    SELECT
        coalesce(a.terminal_id, b.terminal_id) AS terminal_id,
        coalesce(a.ts, b.ts + INTERVAL 24 HOURS) AS ts,
        CASE
            WHEN coalesce(a.visit_id, b.visit_id) IS NULL THEN 'unassigned'
            WHEN b.ts IS NULL THEN 'arrived'
            WHEN a.ts IS NULL THEN 'departed'
            ELSE 'stayed'
        END AS kind,
        (coalesce(a.watts, 0) - coalesce(b.watts, 0)) / 1000 AS kw
    FROM visit_hours AS a
    FULL JOIN visit_hours AS b
        ON a.terminal_id = b.terminal_id
        AND a.ts = b.ts + INTERVAL 24 HOURS
        AND a.visit_id IS NOT DISTINCT FROM b.visit_id
)
SELECT
    later.terminal_id,
    later.ts,
    any_value(later.power_w - earlier.power_w) / 1000 AS change_kw,
    count(*) FILTER (kind = 'arrived') AS arrived_visits,
    count(*) FILTER (kind = 'departed') AS departed_visits,
    count(*) FILTER (kind = 'stayed') AS stayed_visits,
    coalesce(sum(kw) FILTER (kind = 'arrived'), 0) AS arrived_kw,
    coalesce(-sum(kw) FILTER (kind = 'departed'), 0) AS departed_kw,
    coalesce(sum(kw) FILTER (kind = 'stayed'), 0) AS cooling_change_kw,
    coalesce(sum(kw) FILTER (kind = 'unassigned'), 0) AS unassigned_change_kw
FROM hourly_rollup AS later
JOIN hourly_rollup AS earlier
    ON earlier.terminal_id = later.terminal_id AND earlier.ts = later.ts - INTERVAL 24 HOURS
JOIN compared ON compared.terminal_id = later.terminal_id AND compared.ts = later.ts
GROUP BY 1, 2
