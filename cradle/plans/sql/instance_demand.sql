-- Most requests in progress at once per service and 60-second window, counted at every start and window start.
WITH r AS (
  SELECT service_name, epoch_us(ts) AS a, floor(epoch_us(ts) / 60000000)::BIGINT * 60000000 AS w,
    epoch_us(ts) + CASE WHEN latency_ms > 0 AND isfinite(latency_ms) THEN round(latency_ms * 1000)::BIGINT ELSE 0 END AS b
  FROM (SELECT DISTINCT ON (log_id) * FROM request_log)
), m AS (
  SELECT DISTINCT service_name, w, a AS moment FROM r UNION SELECT DISTINCT service_name, w, w FROM r
), steps AS (
  SELECT service_name, a AS moment, 1 AS step FROM r WHERE b > a UNION ALL SELECT service_name, b, -1 FROM r WHERE b > a
), level AS (
  SELECT service_name, moment, sum(sum(step)) OVER (PARTITION BY service_name ORDER BY moment) AS busy FROM steps GROUP BY 1, 2
), peaks AS (
  SELECT m.service_name, m.w, max(coalesce(l.busy, 0)) AS peak
  FROM m ASOF LEFT JOIN level l ON m.service_name = l.service_name AND m.moment >= l.moment GROUP BY 1, 2
)
SELECT p.service_name, to_timestamp(p.w / 1000000) AS window_start, n.requests, p.peak::BIGINT AS peak,
  ceil(p.peak / 80)::BIGINT AS instances, ceil(p.peak / 80) > 2 AS over_limit
FROM peaks p JOIN (SELECT service_name, w, count(*) AS requests FROM r GROUP BY 1, 2) n USING (service_name, w)
