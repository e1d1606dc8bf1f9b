-- Readings by controller model, container size and stack tier.
-- uses: finite_readings
WITH texts AS (
    SELECT
        hardware_type,
        container_size,
        rtrim(rtrim(stack_tier::VARCHAR::DECIMAL(38, 18)::VARCHAR, '0'), '.') AS stack_tier
    FROM finite_readings
)
SELECT
    column_name,
    value_text,
    count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text)::INT
        AS frequency_rank
FROM texts UNPIVOT (value_text FOR column_name IN (hardware_type, container_size, stack_tier))
GROUP BY column_name, value_text
