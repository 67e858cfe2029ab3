-- Requests without a decodable response within 300 seconds, with the failed ones in that span.
WITH q AS (SELECT DISTINCT request_id, endpoint_id, client, sent_at FROM prediction_requests),
d AS {decoded_responses}
SELECT q.request_id, q.endpoint_id, q.client, q.sent_at, count(d.request_id) AS failures,
  last(d.http_status ORDER BY d.received_at, d.http_status) AS last_status
FROM q LEFT JOIN d ON d.request_id = q.request_id
  AND d.received_at BETWEEN q.sent_at AND q.sent_at + INTERVAL 300 SECOND
GROUP BY ALL HAVING NOT coalesce(bool_or(d.decoded), false)
