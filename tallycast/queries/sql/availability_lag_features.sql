WITH merged AS ($merge_indicators)
SELECT m.*,
       m1.retail_sales AS retail_sales_lag_1,
       m2.retail_sales AS retail_sales_lag_2,
       m3.retail_sales AS retail_sales_lag_3,
       m4.retail_sales AS retail_sales_lag_4,
       m5.retail_sales AS retail_sales_lag_5,
       m6.retail_sales AS retail_sales_lag_6,
       m7.retail_sales AS retail_sales_lag_7,
       m8.retail_sales AS retail_sales_lag_8,
       m9.retail_sales AS retail_sales_lag_9,
       m10.retail_sales AS retail_sales_lag_10,
       m11.retail_sales AS retail_sales_lag_11,
       m12.retail_sales AS retail_sales_lag_12,
       m1.consumer_credit AS consumer_credit_lag_1,
       m2.consumer_credit AS consumer_credit_lag_2,
       m3.consumer_credit AS consumer_credit_lag_3,
       m4.consumer_credit AS consumer_credit_lag_4,
       m5.consumer_credit AS consumer_credit_lag_5,
       m6.consumer_credit AS consumer_credit_lag_6,
       m2.personal_consumption AS personal_consumption_lag_2,
       m3.personal_consumption AS personal_consumption_lag_3,
       m4.personal_consumption AS personal_consumption_lag_4,
       m5.personal_consumption AS personal_consumption_lag_5,
       m6.personal_consumption AS personal_consumption_lag_6,
       m1.unemployment_rate AS unemployment_rate_lag_1,
       m2.unemployment_rate AS unemployment_rate_lag_2,
       m3.unemployment_rate AS unemployment_rate_lag_3,
       m4.unemployment_rate AS unemployment_rate_lag_4,
       m5.unemployment_rate AS unemployment_rate_lag_5,
       m6.unemployment_rate AS unemployment_rate_lag_6,
       m3.gdp AS gdp_lag_3,
       m6.gdp AS gdp_lag_6,
       m9.gdp AS gdp_lag_9,
       m12.gdp AS gdp_lag_12,
       list_count([m1.date, m2.date, m3.date, m4.date, m5.date, m6.date, m7.date, m8.date,
                   m9.date, m10.date, m11.date, m12.date]) = 12 AS complete
FROM merged m
LEFT JOIN merged m1 ON m1.market_id = m.market_id AND m1.date = m.date - INTERVAL 1 MONTH
LEFT JOIN merged m2 ON m2.market_id = m.market_id AND m2.date = m.date - INTERVAL 2 MONTH
LEFT JOIN merged m3 ON m3.market_id = m.market_id AND m3.date = m.date - INTERVAL 3 MONTH
LEFT JOIN merged m4 ON m4.market_id = m.market_id AND m4.date = m.date - INTERVAL 4 MONTH
LEFT JOIN merged m5 ON m5.market_id = m.market_id AND m5.date = m.date - INTERVAL 5 MONTH
LEFT JOIN merged m6 ON m6.market_id = m.market_id AND m6.date = m.date - INTERVAL 6 MONTH
LEFT JOIN merged m7 ON m7.market_id = m.market_id AND m7.date = m.date - INTERVAL 7 MONTH
LEFT JOIN merged m8 ON m8.market_id = m.market_id AND m8.date = m.date - INTERVAL 8 MONTH
LEFT JOIN merged m9 ON m9.market_id = m.market_id AND m9.date = m.date - INTERVAL 9 MONTH
LEFT JOIN merged m10 ON m10.market_id = m.market_id AND m10.date = m.date - INTERVAL 10 MONTH
LEFT JOIN merged m11 ON m11.market_id = m.market_id AND m11.date = m.date - INTERVAL 11 MONTH
LEFT JOIN merged m12 ON m12.market_id = m.market_id AND m12.date = m.date - INTERVAL 12 MONTH
