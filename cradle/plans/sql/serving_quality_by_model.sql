-- Hourly serving health per deployed model.
WITH r AS {decoded_responses}
SELECT deployed_model_id,
  date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
  count(*) AS responses, count(*) FILTER (WHERE http_status = 200) AS ok_status,
  count(*) FILTER (WHERE decoded) AS decoded,
  count(*) - count(*) FILTER (WHERE decoded) AS decode_failures,
  quantile_cont(latency_ms, 0.5) AS p50_latency_ms,
  quantile_cont(latency_ms, 0.99) AS p99_latency_ms,
  avg(prediction) AS mean_prediction
FROM r GROUP BY 1, 2
