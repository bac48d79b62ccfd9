WITH merged AS ($merge_indicators),
looked_back AS (
    SELECT m.market_id, m.date, date_diff('month', e.date, m.date) AS k,
           e.* EXCLUDE (market_id, date)
    FROM merged m JOIN merged e ON e.market_id = m.market_id
    WHERE k BETWEEN 0 AND 14
),
measured AS (
    SELECT market_id, date, avg(unemployment_rate) FILTER (k BETWEEN 1 AND 3) AS unemployment,
           1 - max(gdp) FILTER (k = 3) / nullif(max(gdp) FILTER (k = 9), 0) AS gdp_decline,
           1 - max(retail_sales) FILTER (k = 1)
               / nullif(max(retail_sales) FILTER (k BETWEEN 1 AND 12), 0) AS sales_drawdown,
           max(consumer_credit) FILTER (k = 2) / nullif(max(consumer_credit) FILTER (k = 14), 0)
               - max(personal_consumption) FILTER (k = 2)
                 / nullif(max(personal_consumption) FILTER (k = 14), 0) AS credit_gap
    FROM looked_back GROUP BY market_id, date
)
SELECT *, len(list_filter([unemployment_rise - 0.5, gdp_decline - 0.01, sales_drawdown - 0.05,
                           credit_gap - 0.05], lambda excess: excess > 1e-9))::INTEGER
              AS stress_signals,
       stress_signals >= 2 AS stressed
FROM (SELECT market_id, date,
             unemployment - min(unemployment) OVER (PARTITION BY market_id ORDER BY date
                 RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING)
                 AS unemployment_rise,
             gdp_decline, sales_drawdown, credit_gap
      FROM measured)
