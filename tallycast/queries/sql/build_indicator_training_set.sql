WITH lags AS ($lag_values),
judged AS (SELECT feature, abs($correlation_with_sales) > 0.8 AS selected FROM lags GROUP BY feature)
SELECT market_id, date, retail_sales,
       coalesce(list(feature ORDER BY feature) FILTER (selected), []) AS feature_names,
       coalesce(list(value ORDER BY feature) FILTER (selected), []) AS feature_values
FROM lags JOIN judged USING (feature)
GROUP BY market_id, date, retail_sales
