SELECT product_id, month, ordered_qty,
       ordered_lag1,
       avg(ordered_lag1) OVER w3 AS ordered_roll_mean_3,
       avg(ordered_lag1) OVER w6 AS ordered_roll_mean_6,
       avg(ordered_lag1) OVER w12 AS ordered_roll_mean_12,
       stddev_pop(ordered_lag1) OVER w3 AS ordered_roll_std_3,
       stddev_pop(ordered_lag1) OVER w6 AS ordered_roll_std_6,
       stddev_pop(ordered_lag1) OVER w12 AS ordered_roll_std_12,
       ship_lag1,
       avg(ship_lag1) OVER w3 AS ship_roll_mean_3,
       avg(ship_lag1) OVER w6 AS ship_roll_mean_6,
       avg(ship_lag1) OVER w12 AS ship_roll_mean_12,
       customers_lag1,
       avg(customers_lag1) OVER w3 AS customers_roll_mean_3,
       avg(customers_lag1) OVER w6 AS customers_roll_mean_6,
       avg(customers_lag1) OVER w12 AS customers_roll_mean_12,
       lines_lag1,
       if(month(month) IN (6, 12), 0, sin(2 * pi() * month(month) / 12)) AS sin_moy,
       if(month(month) IN (3, 9), 0, cos(2 * pi() * month(month) / 12)) AS cos_moy
FROM (SELECT product_id, month, ordered_qty,
             lag(ordered_qty, 1, 0) OVER series AS ordered_lag1,
             lag(ship_qty, 1, 0) OVER series AS ship_lag1,
             lag(n_customers::DOUBLE, 1, 0) OVER series AS customers_lag1,
             lag(n_lines::DOUBLE, 1, 0) OVER series AS lines_lag1
      FROM panel
      WINDOW series AS (PARTITION BY product_id ORDER BY month))
WINDOW w3 AS (PARTITION BY product_id ORDER BY month ROWS 2 PRECEDING),
       w6 AS (PARTITION BY product_id ORDER BY month ROWS 5 PRECEDING),
       w12 AS (PARTITION BY product_id ORDER BY month ROWS 11 PRECEDING)
