WITH known AS ($indicator_growth_rates)
SELECT market_id, date, a.indicator AS indicator_a, b.indicator AS indicator_b,
       a.known_value * b.known_value AS interaction
FROM known a JOIN known b USING (market_id, date)
WHERE a.indicator < b.indicator
