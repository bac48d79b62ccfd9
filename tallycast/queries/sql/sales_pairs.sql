SELECT market_id, date, retail_sales AS y, retail_sales_lag_1 AS x
FROM ($availability_lag_features) WHERE retail_sales_lag_1 IS NOT NULL
