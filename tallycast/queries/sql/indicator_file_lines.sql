WITH split AS (
    SELECT file_path, market_id, indicator, generate_subscripts(lines, 1)::INTEGER AS line_no,
           unnest(lines) AS line
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM indicator_files)
),
fields AS (
    SELECT *, len(string_split(line, ',')) AS n_fields,
           trim(string_split(line, ',')[1], ' ') AS date_text,
           trim(string_split(line, ',')[2], ' ') AS value_text
    FROM split WHERE line_no = 1 OR line <> ''
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
                THEN try_cast(date_text AS DATE) END AS observation_date,
           CASE WHEN regexp_full_match(value_text, $decimal_pattern)
                     AND isfinite(try_cast(value_text AS DOUBLE))
                THEN try_cast(value_text AS DOUBLE) END AS value
    FROM fields
)
SELECT *, line_no > 1 AS is_data,
       CASE WHEN bool_or(n_fields <> 2 OR line_no = 1 AND date_text <> 'observation_date')
                 OVER whole THEN 'bad_layout'
            WHEN bool_or(line_no > 1 AND observation_date IS NULL) OVER whole THEN 'bad_date'
            ELSE 'ok' END AS status
FROM typed
WINDOW whole AS (PARTITION BY file_path)
