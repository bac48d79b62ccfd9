WITH figures AS ($merged_values)
SELECT market_id, a.indicator AS indicator_a, b.indicator AS indicator_b, count(*) AS n_months,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS r
FROM figures a JOIN figures b USING (market_id, date)
GROUP BY market_id, a.indicator, b.indicator
