-- The typed readings of the release files.
-- uses: release_texts, time_texts, number_texts
SELECT
    file_id,
    terminal_id,
    nullif(visit_id, '') AS visit_id,
    nullif(customer_id, '') AS customer_id,
    nullif(container_id, '') AS container_id,
    nullif(hardware_type, '') AS hardware_type,
    (SELECT time_texts.ts FROM time_texts WHERE timestamp_utc = raw.ts) AS ts,
    (SELECT number FROM number_texts WHERE spelling = raw.power_w) AS power_w,
    (SELECT number FROM number_texts WHERE spelling = raw.energy_wh) AS energy_wh,
    (SELECT number FROM number_texts WHERE spelling = raw.energy_total_wh) AS energy_total_wh,
    (SELECT number FROM number_texts WHERE spelling = raw.setpoint_c) AS setpoint_c,
    (SELECT number FROM number_texts WHERE spelling = raw.ambient_c) AS ambient_c,
    (SELECT number FROM number_texts WHERE spelling = raw.return_c) AS return_c,
    (SELECT number FROM number_texts WHERE spelling = raw.supply_c) AS supply_c,
    nullif(container_size, '') AS container_size,
    (SELECT number FROM number_texts WHERE spelling = raw.stack_tier) AS stack_tier
FROM release_texts AS raw
