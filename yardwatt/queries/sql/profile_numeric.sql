-- Exact statistics of every numeric column.
-- uses: numeric_columns, numeric_readings
SELECT
    column_name,
    count(v) AS value_count,
    avg(v) AS mean_value,
    stddev_samp(v) AS std_value,
    min(v) AS min_value,
    quantile_cont(v, 0.25) AS p25,
    quantile_cont(v, 0.5) AS p50,
    quantile_cont(v, 0.75) AS p75,
    max(v) AS max_value
FROM numeric_columns
LEFT JOIN (
    SELECT unnest(numbers) AS v, generate_subscripts(numbers, 1) AS place FROM numeric_readings
) USING (place)
GROUP BY ALL
