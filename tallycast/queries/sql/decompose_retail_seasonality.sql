WITH merged AS ($merge_indicators),
trends AS (
    SELECT here.market_id, here.date, here.retail_sales, month(here.date) AS month_of_year,
           CASE WHEN count(*) = 13 THEN sum(
               near.retail_sales / if(abs(date_diff('month', here.date, near.date)) = 6, 24, 12)
           ) END AS trend
    FROM merged here JOIN merged near
        ON here.market_id = near.market_id AND abs(date_diff('month', here.date, near.date)) <= 6
    GROUP BY ALL
),
effects AS (
    SELECT market_id, month_of_year, avg(retail_sales - trend) AS effect FROM trends GROUP BY ALL
),
seasons AS (
    SELECT market_id, month_of_year,
           CASE WHEN count(effect) OVER market = 12 THEN effect - avg(effect) OVER market END
               AS seasonal
    FROM effects WINDOW market AS (PARTITION BY market_id)
)
SELECT market_id, date, retail_sales, trend, seasonal, retail_sales - seasonal AS adjusted_sales,
       retail_sales - seasonal - trend AS remainder
FROM trends JOIN seasons USING (market_id, month_of_year)
