-- The naive forecast of the hours ahead.
-- uses: hours_ahead, naive_predictions
SELECT terminal_id, ts, lead_hours, basis, pred_power_kw, pred_p90_kw
FROM hours_ahead JOIN naive_predictions USING (terminal_id, ts)
