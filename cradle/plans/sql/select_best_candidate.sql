-- Framework with the lowest mean absolute error per run; missing last, ties to BQML.
WITH h AS {harmonize_metrics}, r AS (
  SELECT run_id, framework, mean_absolute_error AS v,
    row_number() OVER (PARTITION BY run_id ORDER BY
      CASE WHEN isnan(mean_absolute_error) THEN NULL ELSE mean_absolute_error END ASC NULLS LAST,
      CASE framework WHEN 'BQML' THEN 0 WHEN 'AutoML' THEN 1 ELSE 2 END, framework) AS rk
  FROM h
)
SELECT run_id, 'mean_absolute_error' AS metric, framework AS best_framework, v AS best_value
FROM r WHERE rk = 1
