-- The blends ranked per terminal.
-- uses: naive_blend_scores
SELECT
    * EXCLUDE (hours, peak_threshold_kw),
    row_number() OVER (
        PARTITION BY terminal_id
        ORDER BY round(combined_score::DECIMAL(38, 11), 6), day_weight_pct DESC
    )::INT AS blend_rank
FROM naive_blend_scores
