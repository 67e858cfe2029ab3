-- Each logged prediction with the registry details of the model behind it.
WITH r AS {decoded_responses}, g AS (
  SELECT model_id,
    arg_max(model_version, TRY_CAST(trim(model_version) AS BIGINT)) AS model_version,
    arg_max(model_type, TRY_CAST(trim(model_version) AS BIGINT)) AS model_type,
    arg_max(registration_time, TRY_CAST(trim(model_version) AS BIGINT)) AS registration_time,
    arg_max(metrics_json, TRY_CAST(trim(model_version) AS BIGINT)) AS metrics_json
  FROM model_registry GROUP BY model_id
)
SELECT r.request_id, r.received_at, r.deployed_model_id, r.prediction, d.model_id,
  g.model_version, g.model_type, g.registration_time,
  CASE WHEN json_type(g.metrics_json, '$.mean_absolute_error')
            IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
       THEN CAST(json_extract(g.metrics_json, '$.mean_absolute_error') AS DOUBLE) END
    AS registered_mae
FROM r LEFT JOIN deployments d USING (deployed_model_id) LEFT JOIN g USING (model_id)
