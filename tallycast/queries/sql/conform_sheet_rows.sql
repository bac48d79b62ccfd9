SELECT sheet_id, row_no, coalesce(product_id, 'nan') AS product_id,
       coalesce(customer, 'nan') AS customer, shipped_dt, coalesce(ordered_qty, 0) AS ordered_qty,
       coalesce(ship_qty, 0) AS ship_qty, date_trunc('month', shipped_dt)::DATE AS month
FROM ($typed_sheet_rows)
WHERE accepted AND is_data AND shipped_dt IS NOT NULL
