-- Mean over a service's revisions of each revision's interpolated p99, per 60-second window.
WITH w AS {windowed_log}, s AS (
  SELECT service_name, revision, window_start, quantile_cont(latency_ms, 0.99) AS q
  FROM w GROUP BY 1, 2, 3
)
SELECT service_name, window_start, count(q) AS series, avg(q) AS p99_latency_ms
FROM s GROUP BY 1, 2
