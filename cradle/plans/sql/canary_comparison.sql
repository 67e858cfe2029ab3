-- Deployed models of one endpoint side by side: traffic, errors, level and band mix.
WITH r AS {decoded_responses}, j AS (
  SELECT d.endpoint_id, r.deployed_model_id, r.http_status, r.decoded, r.prediction,
    CASE WHEN r.prediction IS NULL OR isnan(r.prediction) THEN NULL
         WHEN r.prediction < 5.5 THEN 'Low' WHEN r.prediction > 8.5 THEN 'High'
         ELSE 'Normal' END AS band
  FROM r LEFT JOIN deployments d USING (deployed_model_id)
), a AS (
  SELECT endpoint_id, deployed_model_id, count(*) AS responses,
    count(*) FILTER (WHERE http_status <> 200) AS errors,
    count(*) FILTER (WHERE decoded) AS decoded, avg(prediction) AS mean_prediction,
    count(*) FILTER (WHERE band = 'Low') AS low, count(*) FILTER (WHERE band = 'Normal') AS normal,
    count(*) FILTER (WHERE band = 'High') AS high
  FROM j GROUP BY 1, 2
)
SELECT endpoint_id, deployed_model_id, responses,
  responses / sum(responses) OVER (PARTITION BY endpoint_id) AS traffic_share,
  errors / responses AS error_share, decoded, mean_prediction,
  CASE WHEN decoded <> 0 THEN low / decoded END AS low_share,
  CASE WHEN decoded <> 0 THEN normal / decoded END AS normal_share,
  CASE WHEN decoded <> 0 THEN high / decoded END AS high_share
FROM a
