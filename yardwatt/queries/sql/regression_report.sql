-- The usual regression errors of each submission.
-- uses: forecast_residuals
SELECT
    submission_id,
    count(*) AS hours,
    avg(abs(residual_kw)) AS mae_kw,
    100 * mae_kw / nullif(avg(actual_kw), 0) AS mae_pct,
    sqrt(avg(residual_kw ** 2)) AS rmse_kw,
    CASE WHEN count(DISTINCT actual_kw) > 1 THEN 1 - avg(residual_kw ** 2) / var_pop(actual_kw) END
        AS r2,
    100 * avg(abs(residual_kw) / greatest(abs(actual_kw), 2.220446049250313e-16)) AS mape_pct,
    100 - mape_pct AS precision_pct
FROM forecast_residuals
GROUP BY submission_id
