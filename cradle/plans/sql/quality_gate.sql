-- Whether each run's winner passes the mean absolute error threshold of 0.9.
WITH b AS {select_best_candidate}
SELECT run_id, best_framework, metric, best_value, 0.9 AS threshold,
  COALESCE(best_value < 0.9, false) AS deploy
FROM b
