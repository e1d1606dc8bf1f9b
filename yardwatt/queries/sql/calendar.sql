-- The calendar features of every hour on any timeline.
-- uses: timeline_hours
SELECT
    ts,
    hour(ts)::INT AS hour,
    (isodow(ts) - 1)::INT AS day_of_week,
    month(ts)::INT AS month,
    dayofyear(ts)::INT AS day_of_year,
    (isodow(ts) > 5)::INT AS is_weekend,
    sin(2 * pi() * hour(ts) / 24) AS hour_sin,
    cos(2 * pi() * hour(ts) / 24) AS hour_cos,
    sin(2 * pi() * dayofyear(ts) / 365.25) AS doy_sin,
    cos(2 * pi() * dayofyear(ts) / 365.25) AS doy_cos
FROM (SELECT DISTINCT ts FROM timeline_hours)
