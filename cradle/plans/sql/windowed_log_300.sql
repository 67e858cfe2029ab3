-- Request log rows, one per log_id, with the start of their 300-second window.
SELECT log_id, service_name, revision, status, latency_ms,
       to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start
FROM (SELECT DISTINCT ON (log_id) * FROM request_log)
