-- The submitted lines as times and numbers.
-- uses: time_texts, number_texts
SELECT submission_id, line_no, ts, point.number AS pred_power_kw, p90.number AS pred_p90_kw
FROM submission_rows AS raw
LEFT JOIN time_texts USING (timestamp_utc)
LEFT JOIN number_texts AS point ON point.spelling = raw.pred_power_kw
LEFT JOIN number_texts AS p90 ON p90.spelling = raw.pred_p90_kw
