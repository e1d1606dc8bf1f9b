-- The finite numbers of each uncleaned reading, as a list.
-- uses: finite_readings, number_texts
SELECT terminal_id, [
    power_w, energy_wh, energy_total_wh, setpoint_c, ambient_c, return_c, supply_c,
    stack_tier, number
] AS numbers
FROM finite_readings LEFT JOIN number_texts ON spelling = container_size
