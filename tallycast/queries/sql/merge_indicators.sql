WITH monthly AS ($monthly_values)
SELECT * FROM ($merge_of_monthly_values)
