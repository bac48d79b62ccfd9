WITH RECURSIVE fits AS (
    SELECT market_id, $least_squares_line
    FROM ($sales_pairs) GROUP BY market_id HAVING count(*) >= 12
),
steps AS (
    SELECT market_id, 0 AS step, max(date) AS date, arg_max(retail_sales, date) AS predicted_sales
    FROM ($merge_indicators) GROUP BY market_id
    UNION ALL
    SELECT market_id, step + 1, (date + INTERVAL 1 MONTH)::DATE, intercept + slope * predicted_sales
    FROM steps JOIN fits USING (market_id) WHERE step < 12
)
SELECT * FROM steps WHERE step > 0
