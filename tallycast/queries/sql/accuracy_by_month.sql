SELECT month, count(*) AS n_rows, $demand_metrics
FROM product_predictions
GROUP BY month
