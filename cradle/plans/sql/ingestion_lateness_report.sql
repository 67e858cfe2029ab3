-- Arrival delay of request-log rows per service and hour of request time.
WITH l AS (
  SELECT service_name, date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
    (epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS delay_s
  FROM (SELECT DISTINCT ON (log_id) * FROM request_log)
)
SELECT service_name, hour, count(*) AS rows, count(*) FILTER (WHERE delay_s > 600) AS late_rows,
  count(*) FILTER (WHERE delay_s > 600) / count(*) AS late_share,
  quantile_cont(delay_s, 0.5) AS p50_delay_s, quantile_cont(delay_s, 0.99) AS p99_delay_s
FROM l GROUP BY 1, 2
