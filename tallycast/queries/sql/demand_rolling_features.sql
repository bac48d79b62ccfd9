SELECT *,
       avg(ordered_lag1) OVER w3 AS ordered_roll_mean_3,
       stddev_pop(ordered_lag1) OVER w3 AS ordered_roll_std_3,
       avg(ordered_lag1) OVER w6 AS ordered_roll_mean_6,
       stddev_pop(ordered_lag1) OVER w6 AS ordered_roll_std_6,
       avg(ordered_lag1) OVER w12 AS ordered_roll_mean_12,
       stddev_pop(ordered_lag1) OVER w12 AS ordered_roll_std_12
FROM (SELECT *, lag(ordered_qty, 1, 0) OVER (PARTITION BY product_id ORDER BY month) AS ordered_lag1
      FROM ($complete_product_panel))
WINDOW w3 AS (PARTITION BY product_id ORDER BY month ROWS 2 PRECEDING),
       w6 AS (PARTITION BY product_id ORDER BY month ROWS 5 PRECEDING),
       w12 AS (PARTITION BY product_id ORDER BY month ROWS 11 PRECEDING)
