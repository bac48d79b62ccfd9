SELECT market_id, unnest($indicator_names) AS indicator FROM indicator_history GROUP BY market_id
