SELECT DISTINCT * FROM indicator_releases WHERE NOT isnan(value)
