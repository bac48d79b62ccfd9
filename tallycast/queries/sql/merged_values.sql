UNPIVOT ($merge_indicators) ON COLUMNS(* EXCLUDE (market_id, date)) INTO NAME indicator VALUE value
