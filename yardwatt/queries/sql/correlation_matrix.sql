-- The correlation of every ordered pair of numeric columns.
-- uses: numeric_columns, numeric_readings
WITH pairs AS (
    SELECT
        a.column_name AS column_a,
        b.column_name AS column_b,
        CASE WHEN numbers[b.place] IS NOT NULL THEN numbers[a.place] END AS x,
        CASE WHEN numbers[a.place] IS NOT NULL THEN numbers[b.place] END AS y
    FROM
        numeric_columns AS a,
        numeric_columns AS b,
        (SELECT numbers FROM numeric_readings UNION ALL SELECT NULL)
)
SELECT
    column_a,
    column_b,
    count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY ALL
