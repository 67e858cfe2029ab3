-- Which of the four quality thresholds each run and framework passes.
WITH h AS {harmonize_metrics}
SELECT run_id, framework,
  COALESCE(mean_absolute_error < 0.9, false) AS passes_mae,
  COALESCE(mean_squared_error < 1.2, false) AS passes_mse,
  COALESCE(root_mean_squared_error < 1.1, false) AS passes_rmse,
  COALESCE(r2_score > 0.35, false) AS passes_r2
FROM h
