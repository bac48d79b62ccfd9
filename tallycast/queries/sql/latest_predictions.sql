SELECT * FROM (SELECT *, 7 - dense_rank() OVER (ORDER BY month DESC) AS k FROM product_predictions)
WHERE k >= 1
