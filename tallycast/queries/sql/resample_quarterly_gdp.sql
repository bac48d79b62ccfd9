WITH figures AS (SELECT * FROM ($monthly_values) WHERE indicator = 'gdp'),
months AS (
    SELECT market_id,
           unnest(generate_series(min(date), max(date) + INTERVAL 2 MONTH, INTERVAL 1 MONTH))::DATE
               AS date
    FROM figures GROUP BY market_id
)
SELECT m.market_id, m.date, f.value AS gdp, f.source_date, f.date < m.date AS carried
FROM months m ASOF JOIN figures f ON m.market_id = f.market_id AND m.date >= f.date
