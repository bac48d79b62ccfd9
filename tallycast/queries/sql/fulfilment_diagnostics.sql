SELECT (SELECT avg((ordered_qty <> ship_qty)::DOUBLE) FROM ($clean_order_lines))
           AS tx_share_ordered_ne_ship,
       avg((abs(ordered_qty - ship_qty) > 1e-9)::DOUBLE) AS item_month_share_ordered_ne_ship,
       CASE WHEN min(ordered_qty) < max(ordered_qty) AND min(ship_qty) < max(ship_qty)
            THEN corr(ordered_qty, ship_qty) END AS item_month_corr_ordered_ship
FROM ($product_month_totals)
