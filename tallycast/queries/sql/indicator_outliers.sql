SELECT market_id, indicator, observation_date, value, mean_value AS series_mean,
       std_value AS series_std, (value - mean_value) / std_value AS z_score
FROM ($observations) JOIN ($indicator_summary) USING (market_id, indicator)
WHERE min_value < max_value AND abs(z_score) > 3 + 1e-9
