WITH normalized AS (
    SELECT sheet_id,
           [replace(regexp_replace(trim(lower(coalesce(cell, '')), blank),
                                   '[' || blank || ']+', '_', 'g'), '__', '_')
            FOR cell IN cells] AS headers
    FROM (SELECT *, $white_space AS blank FROM sheet_rows
          QUALIFY row_no = min(row_no) OVER (PARTITION BY sheet_id))
),
located AS (
    SELECT sheet_id, headers,
           [list_position(headers, a)
            FOR a IN ['product_id', 'item', 'item_no', 'item_number', 'product', 'sku']
            IF list_contains(headers, a)][1] AS product_id_pos,
           [list_position(headers, a)
            FOR a IN ['customer', 'customer_name', 'customer_num', 'name', 'sold_to', 'bill_to']
            IF list_contains(headers, a)][1] AS customer_pos,
           [list_position(headers, a)
            FOR a IN ['shipped', 'ship_date', 'shipped_date', 'date_shipped']
            IF list_contains(headers, a)][1] AS shipped_pos,
           [list_position(headers, a)
            FOR a IN ['ordered_qty', 'qty_ordered', 'ordered', 'order_qty', 'qty_ord']
            IF list_contains(headers, a)][1] AS ordered_qty_pos,
           [list_position(headers, a)
            FOR a IN ['ship_qty', 'qty_shipped', 'shipped_qty', 'shipped_quantity', 'qty_ship']
            IF list_contains(headers, a)][1] AS ship_qty_pos
    FROM normalized
)
SELECT *, [name FOR name IN [if(product_id_pos IS NULL, 'product_id', NULL),
                             if(customer_pos IS NULL, 'customer', NULL),
                             if(shipped_pos IS NULL, 'shipped', NULL),
                             if(ordered_qty_pos IS NULL, 'ordered_qty', NULL),
                             if(ship_qty_pos IS NULL, 'ship_qty', NULL)]
           IF name IS NOT NULL] AS missing_columns
FROM located
