SELECT product_id, month, sum(ordered_qty) AS ordered_qty, sum(ship_qty) AS ship_qty,
       count(*) AS n_lines, count(DISTINCT customer) AS n_customers,
       max(loaded_at) AS last_loaded_at
FROM ($loaded_lines)
GROUP BY product_id, month
