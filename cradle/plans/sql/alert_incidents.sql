-- Runs of breaching 300-second windows per service and alert kind.
WITH w AS {windowed_log_300}, s AS (
  SELECT service_name, revision, window_start,
    count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS errors,
    quantile_cont(latency_ms, 0.99) AS q
  FROM w GROUP BY 1, 2, 3
), m AS (
  SELECT service_name, window_start, sum(errors) / 300.0 AS error_rate, avg(q) AS p99
  FROM s GROUP BY 1, 2
), b AS (
  SELECT service_name, 'error_rate' AS kind, window_start, error_rate AS value FROM m
  WHERE error_rate > 0.05
  UNION ALL
  SELECT service_name, 'latency', window_start, p99 FROM m WHERE p99 > 2000
), r AS (
  SELECT *, CAST(epoch(window_start) / 300 AS BIGINT)
    - row_number() OVER (PARTITION BY service_name, kind ORDER BY window_start) AS run_id
  FROM b
)
SELECT service_name, kind, min(window_start) AS started_at,
  max(window_start) + INTERVAL 300 SECOND AS ended_at, CAST(count(*) AS INTEGER) AS windows,
  max(value) AS peak, kind = 'error_rate' OR count(*) >= 2 AS fired
FROM r GROUP BY service_name, kind, run_id
