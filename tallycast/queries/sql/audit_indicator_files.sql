WITH present AS (
    SELECT market_id, indicator, status,
           if(status = 'ok', count(*) - 1, NULL) AS n_rows,
           if(status = 'ok', count(*) FILTER (is_data AND value IS NULL), NULL) AS n_missing,
           min(observation_date) FILTER (status = 'ok') AS first_date,
           max(observation_date) FILTER (status = 'ok') AS last_date
    FROM ($indicator_file_lines)
    GROUP BY market_id, indicator, status
)
SELECT market_id, indicator, coalesce(status, 'absent') AS status, n_rows, n_missing, first_date,
       last_date
FROM present
FULL JOIN (SELECT DISTINCT market_id, unnest($indicator_names) AS indicator FROM indicator_files)
USING (market_id, indicator)
