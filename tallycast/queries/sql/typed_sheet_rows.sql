WITH texts AS (
    SELECT sheet_id, row_no, len(missing_columns) = 0 AS accepted,
           row_no > min(row_no) OVER (PARTITION BY sheet_id) AS is_data,
           nullif(trim(cells[product_id_pos], $white_space), '') AS product_id,
           nullif(trim(cells[customer_pos], $white_space), '') AS customer,
           trim(cells[shipped_pos], $white_space) AS shipped,
           trim(cells[ordered_qty_pos], $white_space) AS ordered,
           trim(cells[ship_qty_pos], $white_space) AS sent
    FROM sheet_rows JOIN ($resolve_sheet_headers) USING (sheet_id)
)
SELECT sheet_id, row_no, accepted, is_data, product_id, customer,
       CASE WHEN regexp_full_match(
                shipped, '(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})([ T]\d\d:\d\d:\d\d)?')
            THEN try_strptime(replace(shipped, 'T', ' '),
                              ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y', '%m/%d/%Y %H:%M:%S'])
       END AS shipped_dt,
       CASE WHEN regexp_full_match(ordered, $decimal_pattern)
                 AND isfinite(try_cast(ordered AS DOUBLE))
            THEN try_cast(ordered AS DOUBLE) END AS ordered_qty,
       CASE WHEN regexp_full_match(sent, $decimal_pattern) AND isfinite(try_cast(sent AS DOUBLE))
            THEN try_cast(sent AS DOUBLE) END AS ship_qty
FROM texts
