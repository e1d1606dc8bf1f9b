-- Every target with its UTC time and a status.
-- uses: time_texts
SELECT
    terminal_id,
    timestamp_utc,
    ts,
    CASE
        WHEN coalesce(trim(timestamp_utc, ' '), '') = '' THEN 'blank'
        WHEN ts IS NULL THEN 'bad'
        WHEN ts <> date_trunc('hour', ts) THEN 'off_hour'
        ELSE 'ok'
    END AS status
FROM forecast_targets LEFT JOIN time_texts USING (timestamp_utc)
