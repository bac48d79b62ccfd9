SELECT market_id, count(*) AS n_months, $retail_metrics,
       coalesce(r2 > 0.9 AND mape < 5, false) AS meets_target
FROM (SELECT market_id, y AS y_true, x AS y_pred FROM ($sales_pairs) WHERE year(date) >= 2019)
GROUP BY market_id
