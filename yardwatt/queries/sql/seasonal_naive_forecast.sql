-- The naive forecast of the targets.
-- uses: naive_predictions, target_times
FROM naive_predictions SEMI JOIN target_times USING (terminal_id, ts)
