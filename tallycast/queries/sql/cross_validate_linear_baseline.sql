WITH pairs AS (
    SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY date) AS i FROM ($sales_pairs)
),
folds AS (
    SELECT *, n - (6 - fold) * s AS train_end, unnest(['expanding', 'rolling']) AS scheme
    FROM (SELECT market_id, count(*) AS n, count(*) // 6 AS s, unnest([1, 2, 3, 4, 5]) AS fold
          FROM pairs GROUP BY market_id HAVING count(*) >= 24)
),
fits AS (
    SELECT market_id, scheme, fold, train_end, s, count(*) AS train_rows, $least_squares_line
    FROM folds JOIN pairs USING (market_id)
    WHERE i <= train_end AND (scheme = 'expanding' OR i > train_end - (n - 5 * s))
    GROUP BY market_id, scheme, fold, train_end, s
)
SELECT market_id, scheme, fold, train_rows, min(date) AS valid_start, max(date) AS valid_end,
       sqrt(avg((intercept + slope * x - y) ^ 2)) AS rmse
FROM fits JOIN pairs USING (market_id)
WHERE i > train_end AND i <= train_end + s
GROUP BY market_id, scheme, fold, train_rows
