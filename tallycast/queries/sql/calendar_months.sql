SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM ($clean_order_lines)
