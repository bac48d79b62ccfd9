SELECT coalesce(category, 'unknown') AS category, month, count(*) AS n_rows, $demand_metrics
FROM product_predictions LEFT JOIN product_catalog USING (product_id)
GROUP BY 1, 2
