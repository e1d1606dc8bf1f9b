-- The numeric telemetry columns and their places in a list of numeric_readings.
SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS place
FROM (SELECT [
    'power_w', 'energy_wh', 'energy_total_wh', 'setpoint_c', 'ambient_c', 'return_c', 'supply_c',
    'stack_tier', 'container_size'
] AS names)
