WITH scored AS ($scored_forecasts),
rolling AS (
    SELECT market_id, model, s.month, count(*) AS n_rows, sqrt(avg(w.e ^ 2)) AS rolling_rmse,
           100 * avg(abs(w.e / nullif(w.y_true, 0))) AS rolling_mape
    FROM scored s JOIN scored w USING (market_id, model)
    WHERE date_diff('month', w.month, s.month) BETWEEN 0 AND 2
    GROUP BY market_id, model, s.month
),
rises AS (
    SELECT *, coalesce(date_diff('month', lag(month) OVER timeline, month) = 1
                       AND rolling_rmse > 1.2 * lag(rolling_rmse) OVER timeline, false) AS rise
    FROM rolling
    WINDOW timeline AS (PARTITION BY market_id, model ORDER BY month)
)
SELECT *, rise AND lag(rise, 1, false) OVER (PARTITION BY market_id, model ORDER BY month) AS retrain
FROM rises
