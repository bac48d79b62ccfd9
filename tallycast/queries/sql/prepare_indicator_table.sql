WITH monthly AS (
    SELECT market_id, indicator, date_trunc('month', observation_date)::DATE AS date,
           last(value ORDER BY observation_date, line_no) AS value
    FROM ($load_indicator_files) WHERE value IS NOT NULL GROUP BY ALL
)
SELECT * FROM ($merge_of_monthly_values)
