CASE WHEN min(value) < max(value) AND min(retail_sales) < max(retail_sales)
     THEN corr(value, retail_sales) END
