SELECT request_id, record_no,
       max(value) FILTER (feature = 'ordered_lag1') AS ordered_lag1,
       max(value) FILTER (feature = 'ordered_roll_mean_3') AS ordered_roll_mean_3,
       max(value) FILTER (feature = 'ordered_roll_mean_6') AS ordered_roll_mean_6,
       max(value) FILTER (feature = 'ordered_roll_mean_12') AS ordered_roll_mean_12,
       max(value) FILTER (feature = 'ordered_roll_std_3') AS ordered_roll_std_3,
       max(value) FILTER (feature = 'ordered_roll_std_6') AS ordered_roll_std_6,
       max(value) FILTER (feature = 'ordered_roll_std_12') AS ordered_roll_std_12,
       max(value) FILTER (feature = 'ship_lag1') AS ship_lag1,
       max(value) FILTER (feature = 'ship_roll_mean_3') AS ship_roll_mean_3,
       max(value) FILTER (feature = 'ship_roll_mean_6') AS ship_roll_mean_6,
       max(value) FILTER (feature = 'ship_roll_mean_12') AS ship_roll_mean_12,
       max(value) FILTER (feature = 'customers_lag1') AS customers_lag1,
       max(value) FILTER (feature = 'customers_roll_mean_3') AS customers_roll_mean_3,
       max(value) FILTER (feature = 'customers_roll_mean_6') AS customers_roll_mean_6,
       max(value) FILTER (feature = 'customers_roll_mean_12') AS customers_roll_mean_12,
       max(value) FILTER (feature = 'lines_lag1') AS lines_lag1,
       max(value) FILTER (feature = 'sin_moy') AS sin_moy,
       max(value) FILTER (feature = 'cos_moy') AS cos_moy
FROM ($request_values)
GROUP BY request_id, record_no
