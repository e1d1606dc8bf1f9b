-- Energy and cost per customer and month.
-- uses: clean_readings
SELECT
    customer_id,
    date_trunc('month', ts)::DATE AS month_start,
    count(*) AS reading_count,
    count(DISTINCT visit_id) AS visit_count,
    coalesce(sum(power_w), 0) / 1000 AS energy_kwh,
    0.2e0 * energy_kwh AS cost_eur
FROM clean_readings
GROUP BY 1, 2
