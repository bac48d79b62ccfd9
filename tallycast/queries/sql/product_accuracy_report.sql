SELECT row_number() OVER (ORDER BY actual_total DESC, wape, product_id) AS position, *
FROM (SELECT product_id, count(DISTINCT month) AS months_included, count(*) AS n_rows,
             $demand_metrics
      FROM ($latest_predictions) WHERE product_id IS NOT NULL GROUP BY product_id)
