avg(abs(y_pred - y_true)) AS mae,
sqrt(avg((y_pred - y_true) ^ 2)) AS rmse,
100 * avg(abs((y_pred - y_true) / nullif(y_true, 0))) AS mape,
$r_squared AS r2
