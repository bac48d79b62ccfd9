WITH shared AS (
    FROM ($scored_forecasts)
    QUALIFY count(*) OVER (PARTITION BY market_id, month)
            = count(DISTINCT model) OVER (PARTITION BY market_id)
)
SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY round(rmse, 9), model)::INTEGER
              AS position
FROM (SELECT market_id, model, count(*) AS n_months, $retail_metrics
      FROM shared GROUP BY market_id, model)
