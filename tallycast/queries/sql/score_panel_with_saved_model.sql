WITH records AS (
    SELECT product_id AS owner, month AS part, ordered_qty, feature, value
    FROM ($panel_feature_values) WHERE month >= DATE '2019-05-01'
)
SELECT part AS month, owner AS product_id, ordered_qty AS y_true, forecast AS y_pred
FROM ($forecasts_of_records) JOIN (SELECT DISTINCT owner, part, ordered_qty FROM records)
USING (owner, part)
