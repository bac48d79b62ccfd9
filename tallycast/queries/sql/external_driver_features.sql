WITH common AS (SELECT DISTINCT holiday_date FROM holiday_calendar WHERE market_id IS NULL),
regional AS (
    SELECT market_id, date_trunc('month', holiday_date)::DATE AS month,
           count(DISTINCT holiday_date) AS n_holidays
    FROM holiday_calendar ANTI JOIN common USING (holiday_date) GROUP BY ALL
),
readings AS (
    SELECT market_id, (date_trunc('month', day) + INTERVAL 1 MONTH)::DATE AS month,
           avg(temperature) FILTER (NOT isnan(temperature)) AS temperature,
           avg(precipitation) FILTER (NOT isnan(precipitation)) AS precipitation
    FROM (SELECT DISTINCT * FROM market_weather) GROUP BY ALL
),
exposure AS (
    SELECT product_id, month, avg(temperature) AS temperature_lag1,
           avg(precipitation) AS precipitation_lag1, avg(coalesce(n_holidays, 0)) AS n_regional
    FROM (SELECT product_id, customer, (month + INTERVAL 1 MONTH)::DATE AS month
          FROM ($clean_order_lines))
    LEFT JOIN customer_accounts USING (customer)
    LEFT JOIN readings USING (market_id, month)
    LEFT JOIN regional USING (market_id, month)
    GROUP BY ALL
),
panel AS ($complete_product_panel),
promoted AS (
    SELECT days.product_id, month, count(DISTINCT day) AS n_days
    FROM (SELECT product_id, month, month + unnest(range(day(last_day(month))))::INTEGER AS day
          FROM panel) days
    JOIN product_campaigns ON trim(product_campaigns.product_id, $white_space) = days.product_id
        AND day >= first_day AND (day <= last_day OR last_day IS NULL)
    GROUP BY ALL
)
SELECT product_id, month, ordered_qty, temperature_lag1, precipitation_lag1,
       (SELECT count(*) FROM common WHERE date_trunc('month', holiday_date) = month)
           AS common_holidays,
       coalesce(n_regional, 0) AS regional_holidays, coalesce(n_days, 0)::INTEGER AS campaign_days
FROM panel
LEFT JOIN exposure USING (product_id, month)
LEFT JOIN promoted USING (product_id, month)
