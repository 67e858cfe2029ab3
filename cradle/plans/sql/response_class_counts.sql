-- Requests per service, 60-second window and response class.
WITH w AS {windowed_log}
SELECT service_name, window_start,
  CAST(floor(status / 100) AS BIGINT) || 'xx' AS response_class, count(*) AS requests
FROM w GROUP BY 1, 2, 3
