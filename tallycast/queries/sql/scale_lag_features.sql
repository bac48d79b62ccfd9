SELECT market_id, date, if(is_train, 'train', 'test') AS split, retail_sales,
       ifnull((COLUMNS('.*_lag_.*') - avg(COLUMNS('.*_lag_.*')) FILTER (is_train) OVER ())
              / nullif(stddev_samp(COLUMNS('.*_lag_.*')) FILTER (is_train) OVER (), 0), 0) AS "\0"
FROM (SELECT *, date < DATE '2019-01-01' AS is_train
      FROM ($availability_lag_features) WHERE complete)
