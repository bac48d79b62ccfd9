SELECT count(*) AS test_rows, count(DISTINCT month) AS test_months, $demand_metrics,
       $r_squared AS r2
FROM product_predictions
