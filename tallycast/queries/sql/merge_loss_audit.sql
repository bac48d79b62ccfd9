WITH covered AS (
    SELECT market_id, indicator, date FROM ($monthly_values) WHERE indicator <> 'gdp'
    UNION ALL
    SELECT market_id, 'gdp', date FROM ($resample_quarterly_gdp)
),
counted AS (
    SELECT market_id, indicator, count(date) AS n_months, min(date) AS first_month,
           max(date) AS last_month, coalesce(any_value(n_merged), 0) AS merged_months
    FROM ($expected_series)
    LEFT JOIN covered USING (market_id, indicator)
    LEFT JOIN (SELECT market_id, count(*) AS n_merged FROM ($merge_indicators) GROUP BY market_id)
        USING (market_id)
    GROUP BY market_id, indicator
)
SELECT *, n_months - merged_months AS lost_months,
       CASE WHEN merged_months = 0 THEN 'no_overlap' WHEN merged_months < 12 THEN 'insufficient'
            WHEN merged_months < 24 THEN 'short' ELSE 'ok' END AS verdict
FROM counted
