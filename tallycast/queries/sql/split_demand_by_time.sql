WITH datasets AS (
    SELECT 'lines' AS dataset, product_id, month, ordered_qty FROM ($clean_order_lines)
    UNION ALL SELECT 'totals', product_id, month, ordered_qty FROM ($product_month_totals)
    UNION ALL SELECT 'panel', product_id, month, ordered_qty FROM ($complete_product_panel)
),
parts AS (
    SELECT unnest(['lines', 'totals', 'panel']) AS dataset, *
    FROM (VALUES ('all', DATE '0001-01-01', DATE '9999-12-01'),
                 ('train', DATE '0001-01-01', DATE '2019-04-01'),
                 ('test', DATE '2019-05-01', DATE '9999-12-01')) AS bounds(split, since, through)
)
SELECT p.dataset, split, count(month) AS n_rows, count(DISTINCT product_id) AS n_products,
       count(DISTINCT month) AS n_months, min(month) AS first_month, max(month) AS last_month,
       coalesce(sum(ordered_qty), 0) AS ordered_total
FROM parts p
LEFT JOIN datasets d ON d.dataset = p.dataset AND month BETWEEN since AND through
GROUP BY p.dataset, split
