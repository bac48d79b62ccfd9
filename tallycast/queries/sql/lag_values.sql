UNPIVOT (SELECT market_id, date, retail_sales, COLUMNS('_lag_')
         FROM ($availability_lag_features) WHERE complete)
ON COLUMNS('_lag_') INTO NAME feature VALUE value
