-- Requests per second per service and 60-second window.
WITH w AS {windowed_log}
SELECT service_name, window_start, count(*) AS requests, count(*) / 60.0 AS request_rate
FROM w GROUP BY 1, 2
