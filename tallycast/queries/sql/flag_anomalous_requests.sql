WITH training AS (
    SELECT feature, avg(value) AS train_mean, stddev_samp(value) AS train_std
    FROM ($panel_feature_values) WHERE month <= DATE '2019-04-01'
    GROUP BY feature HAVING min(value) < max(value)
)
SELECT *, (value - train_mean) / train_std AS z_score
FROM ($request_values) JOIN training USING (feature)
WHERE abs(z_score) > 3 + 1e-9
