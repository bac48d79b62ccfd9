SELECT * EXCLUDE (earlier),
       list_reduce(earlier, lambda ema, x: 2 / 4 * x + 2 / 4 * ema) AS ema_3,
       list_reduce(earlier, lambda ema, x: 2 / 7 * x + 5 / 7 * ema) AS ema_6,
       list_reduce(earlier, lambda ema, x: 2 / 13 * x + 11 / 13 * ema) AS ema_12
FROM (SELECT *, list(value) OVER (PARTITION BY market_id, indicator ORDER BY observation_date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
      FROM ($observations) WHERE value IS NOT NULL)
