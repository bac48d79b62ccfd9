CASE indicator WHEN 'gdp' THEN 3 WHEN 'personal_consumption' THEN 2 ELSE 1 END
