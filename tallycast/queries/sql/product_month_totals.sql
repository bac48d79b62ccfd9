SELECT * EXCLUDE (last_loaded_at) FROM ($upsert_monthly_totals)
