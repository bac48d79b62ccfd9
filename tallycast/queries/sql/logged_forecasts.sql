SELECT DISTINCT market_id, model, month,
       CASE WHEN NOT isnan(actual_sales) THEN actual_sales END AS actual_sales,
       CASE WHEN NOT isnan(predicted_sales) THEN predicted_sales END AS predicted_sales,
       CASE WHEN NOT isnan(lower_bound) THEN lower_bound END AS lower_bound,
       CASE WHEN NOT isnan(upper_bound) THEN upper_bound END AS upper_bound
FROM forecast_log
