SELECT * EXCLUDE (complete, earlier),
       month(date)::INTEGER AS month, quarter(date)::INTEGER AS quarter,
       year(date)::INTEGER AS year,
       if(month(date) IN (6, 12), 0, sin(2 * pi() * month(date) / 12)) AS month_sin,
       if(month(date) IN (3, 9), 0, cos(2 * pi() * month(date) / 12)) AS month_cos,
       (retail_sales_lag_1 + retail_sales_lag_2 + retail_sales_lag_3) / 3 AS retail_sales_ma_3,
       CASE WHEN retail_sales_ma_3 IS NOT NULL
            THEN list_stddev_pop([retail_sales_lag_1, retail_sales_lag_2, retail_sales_lag_3])
       END AS retail_sales_std_3,
       list_reduce(earlier, lambda ema, x: 2 / 7 * x + 5 / 7 * ema) AS retail_sales_ema_6,
       retail_sales_lag_1 / nullif(retail_sales_lag_2, 0) - 1 AS retail_sales_pct_change_1m,
       consumer_credit_lag_1 / nullif(consumer_credit_lag_2, 0) - 1 AS consumer_credit_growth_rate
FROM (SELECT *, list(retail_sales) OVER (PARTITION BY market_id ORDER BY date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
      FROM ($availability_lag_features))
