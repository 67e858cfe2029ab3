-- Errors of served predictions against the weights reported after birth.
WITH o AS (
  SELECT request_id, arg_max(coalesce(weight_pounds, 0), reported_at) AS w
  FROM birth_outcomes GROUP BY request_id
), p AS (
  SELECT d.deployed_model_id, CAST(d.received_at AT TIME ZONE 'UTC' AS DATE) AS day,
    d.prediction AS p, CASE WHEN o.w > 0 AND isfinite(o.w) THEN o.w END AS y
  FROM {decoded_responses} d LEFT JOIN o USING (request_id)
  WHERE isfinite(d.prediction)
)
SELECT deployed_model_id, day, count(*) AS predictions, count(y) AS labelled,
  avg(p - y) AS mean_error, avg(abs(p - y)) AS mean_absolute_error,
  avg((p - y) ** 2) AS mean_squared_error, sqrt(avg((p - y) ** 2)) AS root_mean_squared_error,
  CASE WHEN var_pop(y) <> 0 THEN 1 - avg((p - y) ** 2) / var_pop(y) END AS r2_score,
  quantile_cont(abs(p - y), 0.5) AS median_absolute_error
FROM p GROUP BY 1, 2
