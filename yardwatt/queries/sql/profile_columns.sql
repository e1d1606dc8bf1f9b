-- Position, type and missing values of every telemetry column.
WITH described AS (
    SELECT column_name, row_number() OVER ()::INT AS column_position, column_type
    FROM (DESCRIBE container_readings)
),
present AS (
    UNPIVOT (
        SELECT
            count(*) AS row_count,
            count(terminal_id) AS terminal_id,
            count(visit_id) AS visit_id,
            count(customer_id) AS customer_id,
            count(container_id) AS container_id,
            count(hardware_type) AS hardware_type,
            count(ts) AS ts,
            count(power_w) FILTER (NOT isnan(power_w)) AS power_w,
            count(energy_wh) FILTER (NOT isnan(energy_wh)) AS energy_wh,
            count(energy_total_wh) FILTER (NOT isnan(energy_total_wh)) AS energy_total_wh,
            count(setpoint_c) FILTER (NOT isnan(setpoint_c)) AS setpoint_c,
            count(ambient_c) FILTER (NOT isnan(ambient_c)) AS ambient_c,
            count(return_c) FILTER (NOT isnan(return_c)) AS return_c,
            count(supply_c) FILTER (NOT isnan(supply_c)) AS supply_c,
            count(container_size) AS container_size,
            count(stack_tier) FILTER (NOT isnan(stack_tier)) AS stack_tier,
            count(received_at) AS received_at
        FROM container_readings
    ) ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE present_count
)
SELECT
    column_name,
    column_position,
    replace(lower(column_type), 'varchar', 'string') AS data_type,
    row_count,
    row_count - present_count AS missing_count
FROM described JOIN present USING (column_name)
