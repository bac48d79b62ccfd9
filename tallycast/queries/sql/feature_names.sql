['ordered_lag1', 'ordered_roll_mean_3', 'ordered_roll_mean_6', 'ordered_roll_mean_12',
 'ordered_roll_std_3', 'ordered_roll_std_6', 'ordered_roll_std_12', 'ship_lag1',
 'ship_roll_mean_3', 'ship_roll_mean_6', 'ship_roll_mean_12', 'customers_lag1',
 'customers_roll_mean_3', 'customers_roll_mean_6', 'customers_roll_mean_12', 'lines_lag1',
 'sin_moy', 'cos_moy']
