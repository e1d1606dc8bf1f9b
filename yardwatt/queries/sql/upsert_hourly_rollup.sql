-- The hourly rollup, compared with that of the first load.
-- uses: hourly_rollup, clean_readings, first_load_hours
WITH final AS (
    SELECT terminal_id, date_trunc('hour', ts) AS ts, count(*) AS readings
    FROM clean_readings
    GROUP BY 1, 2
)
SELECT
    hourly_rollup.*,
    CASE
        WHEN first_load_hours.readings IS NULL THEN 'inserted'
        WHEN first_load_hours.readings < final.readings THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM hourly_rollup
JOIN final USING (terminal_id, ts)
LEFT JOIN first_load_hours USING (terminal_id, ts)
