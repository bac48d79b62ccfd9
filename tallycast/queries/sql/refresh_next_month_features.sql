WITH observed AS ($complete_product_panel),
panel AS (
    SELECT * FROM observed
    UNION ALL BY NAME
    SELECT product_id, (max(month) + INTERVAL 1 MONTH)::DATE AS month
    FROM observed GROUP BY product_id
)
SELECT * EXCLUDE (ordered_qty) FROM ($features_of_panel) WHERE ordered_qty IS NULL
