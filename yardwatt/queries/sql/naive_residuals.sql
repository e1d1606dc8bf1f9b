-- The naive forecast of every observed hour, and its residual.
-- uses: naive_predictions, hourly_load_kw
SELECT *, load_kw - pred_power_kw AS residual_kw
FROM naive_predictions JOIN hourly_load_kw USING (terminal_id, ts)
