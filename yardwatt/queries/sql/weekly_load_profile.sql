-- Typical and high load for each hour of the week.
-- uses: hourly_load_kw
SELECT
    terminal_id,
    (isodow(ts) - 1)::INT AS day_of_week,
    hour(ts)::INT AS hour,
    count(*) AS hours,
    avg(load_kw) AS mean_kw,
    quantile_cont(load_kw, 0.9e0) AS p90_kw,
    max(load_kw) AS max_kw,
    count(*) FILTER (load_kw >= peak_kw) AS peak_hours
FROM hourly_load_kw
JOIN (SELECT terminal_id, quantile_cont(load_kw, 0.8e0) AS peak_kw FROM hourly_load_kw GROUP BY ALL)
    USING (terminal_id)
GROUP BY ALL
