SELECT file_path, line_no, date_text, previous_date,
       CASE WHEN observation_date IS NULL THEN 'unparseable'
            WHEN observation_date = previous_date THEN 'repeated'
            ELSE 'out_of_order' END AS problem
FROM (SELECT *, lag(observation_date IGNORE NULLS)
                    OVER (PARTITION BY file_path ORDER BY line_no) AS previous_date
      FROM ($indicator_file_lines) WHERE is_data)
WHERE observation_date IS NULL OR observation_date <= previous_date
