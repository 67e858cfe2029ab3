-- Request log rows, one per log_id, with the start of their 60-second window.
SELECT log_id, service_name, revision, status, latency_ms,
       to_timestamp(floor(epoch_us(ts) / 60000000) * 60) AS window_start
FROM (SELECT DISTINCT ON (log_id) * FROM request_log)
