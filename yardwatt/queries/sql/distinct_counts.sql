-- The exact counts that approx_distinct_counts estimates.
SELECT
    terminal_id,
    ts::DATE AS load_date,
    count(*) AS row_count,
    count(DISTINCT container_id) AS containers,
    count(DISTINCT visit_id) AS visits,
    count(DISTINCT customer_id) AS customers
FROM container_readings
WHERE ts IS NOT NULL
GROUP BY CUBE (terminal_id, load_date)
