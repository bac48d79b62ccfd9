SELECT coalesce(nullif(trim(product_id, $white_space), ''), 'nan') AS product_id,
       coalesce(nullif(trim(customer, $white_space), ''), 'nan') AS customer,
       shipped AS shipped_dt,
       CASE WHEN NOT isnan(ordered_qty) THEN ordered_qty ELSE 0 END AS ordered_qty,
       CASE WHEN NOT isnan(ship_qty) THEN ship_qty ELSE 0 END AS ship_qty,
       date_trunc('month', shipped)::DATE AS month,
       loaded_at
FROM order_lines
WHERE shipped IS NOT NULL
