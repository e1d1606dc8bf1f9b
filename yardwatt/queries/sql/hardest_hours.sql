-- The hours of the day ranked by the naive forecast's error.
-- uses: naive_residuals
SELECT
    *,
    row_number() OVER (
        PARTITION BY terminal_id ORDER BY round(mae_kw::DECIMAL(38, 11), 6) DESC, hour
    )::INT AS difficulty_rank
FROM (
    SELECT
        terminal_id,
        hour(ts)::INT AS hour,
        count(*) AS hours,
        avg(abs(residual_kw)) AS mae_kw,
        avg(residual_kw) AS bias_kw
    FROM naive_residuals
    WHERE basis <> 'none'
    GROUP BY ALL
)
