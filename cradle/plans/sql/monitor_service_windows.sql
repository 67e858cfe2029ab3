-- The dashboard row per service and 60-second window.
WITH w AS {windowed_log}, s AS (
  SELECT service_name, revision, window_start, count(*) AS requests,
    count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS errors_4xx,
    quantile_cont(latency_ms, 0.99) AS q
  FROM w GROUP BY 1, 2, 3
)
SELECT service_name, window_start, CAST(sum(requests) AS BIGINT) AS requests,
  sum(requests) / 60.0 AS request_rate, CAST(sum(errors_4xx) AS BIGINT) AS errors_4xx,
  sum(errors_4xx) / 60.0 AS error_rate, sum(errors_4xx) / sum(requests) AS error_ratio,
  avg(q) AS p99_latency_ms
FROM s GROUP BY 1, 2
