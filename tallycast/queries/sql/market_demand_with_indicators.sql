WITH merged AS ($merge_indicators),
demand AS (
    SELECT market_id, month, sum(ordered_qty) AS ordered_qty,
           count(DISTINCT customer) AS n_customers
    FROM ($clean_order_lines) JOIN customer_accounts USING (customer)
    WHERE market_id IS NOT NULL
    GROUP BY market_id, month
),
grid AS (SELECT market_id, unnest(($calendar_months))::DATE AS month FROM demand GROUP BY market_id)
SELECT g.market_id, g.month, coalesce(ordered_qty, 0) AS ordered_qty,
       coalesce(n_customers, 0) AS n_customers,
       m1.retail_sales AS retail_sales_lag_1,
       m1.consumer_credit AS consumer_credit_lag_1,
       m2.personal_consumption AS personal_consumption_lag_2,
       m1.unemployment_rate AS unemployment_rate_lag_1,
       m3.gdp AS gdp_lag_3
FROM grid g
LEFT JOIN demand d ON d.market_id = g.market_id AND d.month = g.month
LEFT JOIN merged m1 ON m1.market_id = g.market_id AND m1.date = g.month - INTERVAL 1 MONTH
LEFT JOIN merged m2 ON m2.market_id = g.market_id AND m2.date = g.month - INTERVAL 2 MONTH
LEFT JOIN merged m3 ON m3.market_id = g.market_id AND m3.date = g.month - INTERVAL 3 MONTH
