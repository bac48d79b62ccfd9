WITH latest AS ($latest_predictions)
SELECT product_id,
       (SELECT list_sort(list(DISTINCT strftime(month, '%Y-%m'))) FROM latest) AS months,
       coalesce(sum(y_true) FILTER (k = 1), 0) AS y_true_1,
       coalesce(sum(y_true) FILTER (k = 2), 0) AS y_true_2,
       coalesce(sum(y_true) FILTER (k = 3), 0) AS y_true_3,
       coalesce(sum(y_true) FILTER (k = 4), 0) AS y_true_4,
       coalesce(sum(y_true) FILTER (k = 5), 0) AS y_true_5,
       coalesce(sum(y_true) FILTER (k = 6), 0) AS y_true_6,
       coalesce(sum(y_pred) FILTER (k = 1), 0) AS y_pred_1,
       coalesce(sum(y_pred) FILTER (k = 2), 0) AS y_pred_2,
       coalesce(sum(y_pred) FILTER (k = 3), 0) AS y_pred_3,
       coalesce(sum(y_pred) FILTER (k = 4), 0) AS y_pred_4,
       coalesce(sum(y_pred) FILTER (k = 5), 0) AS y_pred_5,
       coalesce(sum(y_pred) FILTER (k = 6), 0) AS y_pred_6
FROM latest
WHERE product_id IS NOT NULL
GROUP BY product_id
