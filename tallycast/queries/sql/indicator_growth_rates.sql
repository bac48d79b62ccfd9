WITH figures AS (
    SELECT *, date - to_months($reporting_lag) AS known_date FROM ($merged_values)
)
SELECT f.market_id, f.date, f.indicator, k.value AS known_value,
       k.value / nullif(p.value, 0) - 1 AS growth_period,
       k.value / nullif(y.value, 0) - 1 AS growth_year
FROM figures f
LEFT JOIN figures k ON k.market_id = f.market_id AND k.indicator = f.indicator
    AND k.date = f.known_date
LEFT JOIN figures p ON p.market_id = f.market_id AND p.indicator = f.indicator
    AND p.date = f.known_date - to_months(if(f.indicator = 'gdp', 3, 1))
LEFT JOIN figures y ON y.market_id = f.market_id AND y.indicator = f.indicator
    AND y.date = f.known_date - INTERVAL 12 MONTH
