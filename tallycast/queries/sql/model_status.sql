SELECT run_cutoff, market_id, model, rolling_rmse, rolling_mape,
       coalesce(retrain, false) AS drifting, mean_residual, coalesce(bias.biased, false) AS biased,
       miss_rate, coalesce(coverage.degraded, false) AS degraded,
       CASE WHEN retrain OR bias.biased THEN 'retrain' WHEN coverage.degraded THEN 'degraded'
            WHEN rolling_rmse IS NULL THEN 'unchecked' ELSE 'ok' END AS status
FROM (SELECT DISTINCT run_cutoff, run_cutoff AS month, market_id, model FROM forecast_log)
LEFT JOIN ($accuracy_drift_alerts) drift USING (market_id, model, month)
LEFT JOIN ($residual_bias_check) bias USING (market_id, model)
LEFT JOIN ($interval_coverage_check) coverage USING (market_id, model)
