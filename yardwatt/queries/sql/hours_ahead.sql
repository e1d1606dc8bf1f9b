-- The 24 hours after each terminal's latest load.
-- uses: hourly_load_kw
SELECT terminal_id, latest + to_hours(lead_hours) AS ts, lead_hours::INT AS lead_hours
FROM (
    SELECT terminal_id, max(ts) AS latest, unnest(generate_series(1, 24)) AS lead_hours
    FROM hourly_load_kw
    GROUP BY terminal_id
)
