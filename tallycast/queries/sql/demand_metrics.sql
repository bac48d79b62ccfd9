sum(y_true) AS actual_total,
sum(y_pred) AS pred_total,
avg(abs(y_pred - y_true)) AS mae,
sqrt(avg((y_pred - y_true) ^ 2)) AS rmse,
avg(abs(y_pred - y_true) / greatest((abs(y_true) + abs(y_pred)) / 2, 1e-9)) AS smape,
sum(abs(y_pred - y_true)) / greatest(sum(abs(y_true)), 1e-9) AS wape,
sum(y_pred - y_true) / greatest(sum(abs(y_true)), 1e-9) AS bias_ratio
