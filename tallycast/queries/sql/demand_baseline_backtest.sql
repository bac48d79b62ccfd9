WITH forecasts AS (
    SELECT month, ordered_qty AS y_true,
           unnest(['last_month', 'mean_3', 'mean_6', 'mean_12']) AS method,
           greatest(0, unnest([ordered_lag1, ordered_roll_mean_3, ordered_roll_mean_6,
                               ordered_roll_mean_12])) AS y_pred
    FROM ($demand_rolling_features) WHERE month >= DATE '2019-05-01'
)
SELECT method, month, count(*) AS n_rows, $demand_metrics
FROM forecasts
GROUP BY method, month
