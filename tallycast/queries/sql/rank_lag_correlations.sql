SELECT market_id, feature, n_rows, r,
       row_number() OVER (PARTITION BY market_id ORDER BY size DESC NULLS LAST, feature)::INTEGER
           AS position,
       CASE WHEN size > 0.8 THEN 'strong' WHEN size > 0.5 THEN 'moderate' ELSE 'weak' END
           AS strength,
       coalesce(size > 0.8, false) AS recommended
FROM (SELECT market_id, feature, count(*) AS n_rows, $correlation_with_sales AS r,
             round(abs(r), 9) AS size
      FROM ($lag_values) GROUP BY market_id, feature)
