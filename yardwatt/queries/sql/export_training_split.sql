-- Where each terminal's training rows are cut, and how many lie on either side.
-- uses: training_table
SELECT
    terminal_id,
    split_date,
    count(*) FILTER (ts < split_date) AS train_rows,
    count(*) FILTER (ts >= split_date) AS validation_rows,
    30 AS validation_days
FROM (
    SELECT *, max(ts) OVER (PARTITION BY terminal_id) - INTERVAL 30 DAY AS split_date
    FROM training_table
)
GROUP BY terminal_id, split_date
