WITH wide AS (
    SELECT market_id, date,
           max(value) FILTER (indicator = 'retail_sales') AS retail_sales,
           max(value) FILTER (indicator = 'consumer_credit') AS consumer_credit,
           max(value) FILTER (indicator = 'personal_consumption') AS personal_consumption,
           max(value) FILTER (indicator = 'unemployment_rate') AS unemployment_rate
    FROM monthly
    WHERE list_contains($indicator_names, indicator) AND indicator <> 'gdp'
    GROUP BY market_id, date
    HAVING count(*) = 4
),
quarterly AS (
    SELECT *, max(date) OVER (PARTITION BY market_id) + INTERVAL 2 MONTH AS through
    FROM monthly WHERE indicator = 'gdp'
)
SELECT w.*, q.value AS gdp
FROM wide w ASOF JOIN quarterly q ON w.market_id = q.market_id AND w.date >= q.date
WHERE w.date <= q.through
