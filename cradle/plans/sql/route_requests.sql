-- Each distinct request assigned to the deployment whose share interval holds its bucket.
WITH s AS {traffic_shares}, r AS (
  SELECT DISTINCT ON (request_id) request_id, endpoint_id,
    ((request_id % 10000 + 10000) % 10000) / 100.0 AS bucket
  FROM prediction_requests
)
SELECT r.request_id, r.endpoint_id, r.bucket, s.deployed_model_id
FROM r LEFT JOIN s ON r.endpoint_id = s.endpoint_id AND r.bucket >= s.lo AND r.bucket < s.hi
