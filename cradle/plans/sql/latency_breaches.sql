-- 300-second windows whose mean per-revision p99 exceeds 2000 ms, with their run id.
WITH w AS {windowed_log_300}, s AS (
  SELECT service_name, revision, window_start, quantile_cont(latency_ms, 0.99) AS q
  FROM w GROUP BY 1, 2, 3
), m AS (
  SELECT service_name, window_start, avg(q) AS p99 FROM s GROUP BY 1, 2
)
SELECT service_name, window_start, p99,
  CAST(epoch(window_start) / 300 AS BIGINT)
    - row_number() OVER (PARTITION BY service_name ORDER BY window_start) AS run_id
FROM m WHERE p99 > 2000
