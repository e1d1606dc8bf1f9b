-- The UTC time of every well-formed time text in the input tables.
-- uses: release_texts
WITH texts AS (
    SELECT timestamp_utc FROM forecast_targets
    UNION SELECT timestamp_utc FROM submission_rows
    UNION SELECT ts FROM release_texts
),
parts AS (
    SELECT timestamp_utc, unnest(regexp_extract(
        timestamp_utc,
        '^ *(\d{4}-\d\d-\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d+))?)?'
            || '(?:Z|([+-])(\d\d):(\d\d))?)? *$',
        ['d', 'h', 'm', 's', 'fraction', 'direction', 'zone_h', 'zone_m']
    ))
    FROM texts
),
times AS (
    SELECT
        timestamp_utc,
        try_cast(d AS DATE)::TIMESTAMP
            + to_seconds(('0' || h)::INT * 3600 + ('0' || m)::INT * 60 + ('0' || s)::INT)
            + to_microseconds(rpad(fraction, 6, '0')::INT)
            + to_minutes(
                if(direction = '-', 1, -1) * (('0' || zone_h)::INT * 60 + ('0' || zone_m)::INT)
            ) AS ts
    FROM parts
    WHERE h < '24' AND m < '60' AND s < '60' AND zone_h < '24' AND zone_m < '60'
)
SELECT * FROM times WHERE year(ts) BETWEEN 1 AND 9999
