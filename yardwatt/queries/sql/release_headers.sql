-- Each release file's trimmed header names and its status.
-- uses: release_lines
SELECT
    release_files.file_id,
    terminal_id,
    received_at,
    coalesce([trim(name, ' ') FOR name IN fields], []) AS names,
    CASE
        WHEN line_no IS NULL THEN 'empty'
        WHEN list_has_all(names, [
            'container_visit_uuid', 'customer_uuid', 'container_uuid', 'EventTime', 'AvPowerCons',
            'TemperatureSetPoint', 'TemperatureAmbient', 'TemperatureReturn'
        ]) AND list_has_any(names, ['TemperatureSupply', 'RemperatureSupply']) THEN 'ok'
        ELSE 'missing_columns'
    END AS status
FROM release_files LEFT JOIN (FROM release_lines WHERE line_no = 1) USING (file_id)
