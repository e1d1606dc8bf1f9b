-- Distinct readings with negative power raised to 0.
-- uses: distinct_readings
SELECT * REPLACE (CASE WHEN power_w < 0 THEN 0 ELSE power_w END AS power_w) FROM distinct_readings
