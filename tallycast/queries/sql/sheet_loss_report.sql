SELECT sheet_id, accepted, count(*) - 1 AS data_rows, count(*) FILTER (kept) AS kept_rows,
       count(*) FILTER (accepted AND is_data AND NOT kept) AS dropped_rows,
       count(*) FILTER (kept AND ordered_qty IS NULL) AS zeroed_ordered,
       count(*) FILTER (kept AND ship_qty IS NULL) AS zeroed_shipped,
       count(*) FILTER (kept AND product_id IS NULL) AS blank_products,
       count(*) FILTER (kept AND customer IS NULL) AS blank_customers
FROM (SELECT *, accepted AND is_data AND shipped_dt IS NOT NULL AS kept FROM ($typed_sheet_rows))
GROUP BY sheet_id, accepted
