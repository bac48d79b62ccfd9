SELECT product_id, month, ordered_qty, list_avg(earlier) AS expected,
       list_stddev_pop(earlier) AS spread, (ordered_qty - expected) / spread AS z_score
FROM (SELECT *, list(ordered_qty) OVER (PARTITION BY product_id ORDER BY month
                                        ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS earlier
      FROM ($complete_product_panel))
WHERE len(earlier) = 12 AND list_min(earlier) < list_max(earlier) AND abs(z_score) > 3 + 1e-9
