SELECT market_id, model, count(*) AS n_rows, avg(-e) AS mean_residual,
       stddev_samp(e) AS std_residual,
       CASE WHEN std_residual > 1e-9 THEN mean_residual * sqrt(n_rows) / std_residual END AS t_stat,
       coalesce(abs(t_stat) > 1.96, std_residual <= 1e-9 AND abs(mean_residual) > 1e-9, false)
           AS biased
FROM ($scored_forecasts)
GROUP BY market_id, model
