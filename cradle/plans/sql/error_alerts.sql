-- 300-second windows with more than 0.05 client errors per second.
WITH w AS {windowed_log_300}, r AS (
  SELECT service_name, window_start, count(*) AS requests,
    count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS errors
  FROM w GROUP BY 1, 2
)
SELECT service_name, window_start, errors, errors / 300.0 AS error_rate,
  errors / requests AS error_ratio
FROM r WHERE errors / 300.0 > 0.05
