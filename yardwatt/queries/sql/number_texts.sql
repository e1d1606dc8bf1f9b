-- The value of every well-formed number text in the input tables.
-- uses: release_lines
SELECT spelling, try_cast(replace(trim(spelling), ',', '.') AS DOUBLE) AS number
FROM (
    SELECT pred_power_kw AS spelling FROM submission_rows
    UNION SELECT pred_p90_kw FROM submission_rows
    UNION SELECT container_size FROM container_readings
    UNION SELECT unnest(fields) FROM release_lines
)
WHERE regexp_full_match(spelling, ' *[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)? *')
    AND isfinite(number)
