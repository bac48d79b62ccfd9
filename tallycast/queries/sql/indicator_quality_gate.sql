WITH findings AS (
    SELECT market_id, indicator, 'absent' AS kind FROM ($merge_loss_audit) WHERE n_months = 0
    UNION ALL SELECT market_id, indicator, 'missing' FROM ($observations) WHERE value IS NULL
    UNION ALL SELECT market_id, indicator, 'outlier' FROM ($indicator_outliers)
    UNION ALL SELECT market_id, indicator, 'stale' FROM ($indicator_freshness) WHERE stale
    UNION ALL SELECT market_id, 'gdp', 'merged' FROM ($merge_indicators)
    UNION ALL SELECT market_id, indicator, 'listed' FROM ($expected_series)
)
SELECT market_id, count(*) FILTER (kind = 'absent') AS absent_series,
       count(*) FILTER (kind = 'missing') AS missing_values,
       count(*) FILTER (kind = 'outlier') AS outliers,
       count(*) FILTER (kind = 'stale') AS stale_series,
       count(*) FILTER (kind = 'merged') AS merged_months,
       CASE WHEN merged_months < 12 THEN 'blocked'
            WHEN merged_months < 24 OR absent_series + missing_values + outliers + stale_series > 0
            THEN 'warning' ELSE 'ok' END AS status
FROM findings
WHERE list_contains($indicator_names, indicator)
GROUP BY market_id
