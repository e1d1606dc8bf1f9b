-- The texts of every well-formed data line of the accepted release files, by column.
-- uses: release_headers, release_lines
SELECT
    file_id,
    terminal_id,
    fields[list_position(names, 'container_visit_uuid')] AS visit_id,
    fields[list_position(names, 'customer_uuid')] AS customer_id,
    fields[list_position(names, 'container_uuid')] AS container_id,
    fields[list_position(names, 'HardwareType')] AS hardware_type,
    fields[list_position(names, 'EventTime')] AS ts,
    fields[list_position(names, 'AvPowerCons')] AS power_w,
    fields[list_position(names, 'TtlEnergyConsHour')] AS energy_wh,
    fields[list_position(names, 'TtlEnergyCons')] AS energy_total_wh,
    fields[list_position(names, 'TemperatureSetPoint')] AS setpoint_c,
    fields[list_position(names, 'TemperatureAmbient')] AS ambient_c,
    fields[list_position(names, 'TemperatureReturn')] AS return_c,
    fields[coalesce(
        list_position(names, 'TemperatureSupply'), list_position(names, 'RemperatureSupply')
    )] AS supply_c,
    fields[list_position(names, 'ContainerSize')] AS container_size,
    fields[list_position(names, 'stack_tier')] AS stack_tier
FROM release_headers JOIN release_lines USING (file_id)
WHERE status = 'ok' AND line_no > 1 AND len(fields) <= len(names)
