SELECT *, actual_sales AS y_true, predicted_sales AS y_pred, predicted_sales - actual_sales AS e
FROM ($logged_forecasts) WHERE actual_sales IS NOT NULL AND predicted_sales IS NOT NULL
