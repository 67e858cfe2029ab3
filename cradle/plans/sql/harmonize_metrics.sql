-- One row of standard metrics per training run and framework.
WITH l AS (
  SELECT run_id,
    CASE WHEN lower(framework) = 'bqml' THEN 'BQML' WHEN lower(framework) = 'automl' THEN 'AutoML'
         ELSE framework END AS framework,
    CASE metric_name
      WHEN 'mean_absolute_error' THEN 'mae' WHEN 'meanAbsoluteError' THEN 'mae' WHEN 'mae' THEN 'mae'
      WHEN 'mean_squared_error' THEN 'mse' WHEN 'MeanSquaredError' THEN 'mse' WHEN 'mse' THEN 'mse'
      WHEN 'root_mean_squared_error' THEN 'rmse' WHEN 'rootMeanSquaredError' THEN 'rmse'
      WHEN 'r2_score' THEN 'r2' WHEN 'rSquared' THEN 'r2'
      WHEN 'median_absolute_error' THEN 'medae' WHEN 'medianAbsoluteError' THEN 'medae'
    END AS col,
    CASE WHEN regexp_matches(trim(metric_value, ' '),
                             '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trim(metric_value, ' ') AS DOUBLE) END AS value,
    logged_at
  FROM metric_log
), w AS (
  SELECT run_id, framework,
    first(value ORDER BY logged_at, value) FILTER (WHERE col = 'mae' AND value IS NOT NULL) AS mae,
    first(value ORDER BY logged_at, value) FILTER (WHERE col = 'mse' AND value IS NOT NULL) AS mse,
    first(value ORDER BY logged_at, value) FILTER (WHERE col = 'rmse' AND value IS NOT NULL) AS rmse,
    first(value ORDER BY logged_at, value) FILTER (WHERE col = 'r2' AND value IS NOT NULL) AS r2,
    first(value ORDER BY logged_at, value) FILTER (WHERE col = 'medae' AND value IS NOT NULL) AS medae
  FROM l GROUP BY run_id, framework
)
SELECT run_id, framework, mae AS mean_absolute_error,
  COALESCE(mse, rmse * rmse) AS mean_squared_error,
  COALESCE(rmse, CASE WHEN mse >= 0 THEN sqrt(mse) END) AS root_mean_squared_error,
  r2 AS r2_score, medae AS median_absolute_error
FROM w
