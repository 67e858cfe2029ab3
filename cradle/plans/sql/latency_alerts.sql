-- Windows where the latency breach has lasted at least two consecutive windows.
WITH b AS {latency_breaches}, r AS (
  SELECT service_name, window_start, p99,
    CAST(row_number() OVER (PARTITION BY service_name, run_id ORDER BY window_start) AS INTEGER)
      AS run_windows
  FROM b
)
SELECT service_name, window_start, p99 AS p99_latency_ms, run_windows
FROM r WHERE run_windows >= 2
