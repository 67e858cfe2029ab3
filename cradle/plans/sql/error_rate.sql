-- Client-error rate per second and ratio per service and 60-second window.
WITH w AS {windowed_log}
SELECT service_name, window_start, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS errors,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) / 60.0 AS error_rate,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) / count(*) AS error_ratio
FROM w GROUP BY 1, 2
