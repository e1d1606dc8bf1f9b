-- The scores of the standard blend.
-- uses: naive_blend_scores
SELECT * EXCLUDE (day_weight_pct) FROM naive_blend_scores WHERE day_weight_pct = 70
