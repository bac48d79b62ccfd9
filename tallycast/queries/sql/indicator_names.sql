['retail_sales', 'consumer_credit', 'personal_consumption', 'unemployment_rate', 'gdp']
