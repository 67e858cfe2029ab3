-- Requests routed by the traffic split, with registry details and the fixed model's score.
WITH r AS {route_requests}, s AS {score_requests_batch}, g AS (
  SELECT model_id,
    arg_max(model_version, TRY_CAST(trim(model_version) AS BIGINT)) AS model_version,
    arg_max(model_type, TRY_CAST(trim(model_version) AS BIGINT)) AS model_type
  FROM model_registry GROUP BY model_id
)
SELECT r.request_id, r.endpoint_id, r.deployed_model_id, d.model_id, g.model_version,
  g.model_type, s.prediction
FROM r JOIN s USING (request_id)
LEFT JOIN deployments d USING (deployed_model_id)
LEFT JOIN g USING (model_id)
