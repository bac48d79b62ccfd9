CASE WHEN count(*) < 2 THEN NULL
     WHEN min(y_true) = max(y_true) THEN bool_and(y_pred = y_true)::DOUBLE
     ELSE 1 - avg((y_pred - y_true) ^ 2) / var_pop(y_true) END
