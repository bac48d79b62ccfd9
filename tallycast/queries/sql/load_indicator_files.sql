SELECT market_id, indicator, line_no, observation_date, value
FROM ($indicator_file_lines)
WHERE is_data AND status = 'ok'
