WITH named AS (
    SELECT request_id, unnest($feature_names) AS feature, body
    FROM (SELECT DISTINCT request_id, if(json_valid(payload), payload, 'null') AS body
          FROM predict_requests)
),
lists AS (
    SELECT request_id, feature,
           CASE WHEN json_type(body) = 'ARRAY'
                THEN [json_extract(record, '/' || feature) FOR record IN json_extract(body, '$[*]')]
                ELSE json_extract(json_extract(body, '/' || feature), '$[*]') END AS cells
    FROM named
),
numbers AS (
    SELECT request_id, record_no, feature,
           CASE WHEN json_type(cell) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN cell::DOUBLE END AS value
    FROM (SELECT *, generate_subscripts(cells, 1)::INTEGER AS record_no, unnest(cells) AS cell
          FROM lists)
)
SELECT * FROM numbers
WINDOW request AS (PARTITION BY request_id)
QUALIFY count(*) FILTER (isfinite(value)) OVER request = 18 * max(record_no) OVER request
