WITH totals AS ($product_month_totals)
SELECT product_id, month, coalesce(ordered_qty, 0) AS ordered_qty,
       coalesce(ship_qty, 0) AS ship_qty, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_customers, 0) AS n_customers
FROM (SELECT product_id, unnest(($calendar_months))::DATE AS month FROM totals GROUP BY product_id)
LEFT JOIN totals USING (product_id, month)
