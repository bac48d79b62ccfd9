(WITH forecast_log AS (
    SELECT *, DATE '2019-10-01' AS run_cutoff FROM main.forecast_log WHERE month <= run_cutoff
) $model_status)
UNION ALL
(WITH forecast_log AS (
    SELECT *, DATE '2019-11-01' AS run_cutoff FROM main.forecast_log WHERE month <= run_cutoff
) $model_status)
UNION ALL
(WITH forecast_log AS (
    SELECT *, DATE '2019-12-01' AS run_cutoff FROM main.forecast_log WHERE month <= run_cutoff
) $model_status)
