-- Each distinct request with its responses, first arrival and first usable prediction.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, endpoint_id, sent_at
           FROM prediction_requests),
d AS {decoded_responses}, a AS (
  SELECT request_id, count(*) AS responses, min(received_at) AS first_received_at,
    first(prediction ORDER BY received_at, prediction) FILTER (WHERE decoded) AS prediction
  FROM d GROUP BY request_id
)
SELECT r.request_id, r.endpoint_id, r.sent_at, COALESCE(a.responses, 0) AS responses,
  COALESCE(a.responses, 0) > 0 AS answered, a.first_received_at,
  (epoch_us(a.first_received_at) - epoch_us(r.sent_at)) / 1000.0 AS round_trip_ms,
  a.prediction
FROM r LEFT JOIN a USING (request_id)
