UNPIVOT ($demand_model_features) ON COLUMNS(* EXCLUDE (product_id, month, ordered_qty))
INTO NAME feature VALUE value
