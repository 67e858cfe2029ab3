-- Next traffic split: everything to the endpoint's most accurate deployment if it errs by
-- less than 0.9 pounds on average, else the split in use.
WITH a AS (
  SELECT deployed_model_id, sum(labelled) AS labelled,
    sum(mean_absolute_error * labelled) / sum(labelled) AS mae
  FROM {online_accuracy} GROUP BY 1
), d AS (
  SELECT e.endpoint_id, e.deployed_model_id, e.traffic_percent,
    CAST(coalesce(a.labelled, 0) AS BIGINT) AS labelled, a.mae,
    a.mae IS NOT NULL AND row_number() OVER (PARTITION BY e.endpoint_id
      ORDER BY a.mae NULLS LAST, e.deployed_model_id) = 1 AS is_best
  FROM deployments e LEFT JOIN a USING (deployed_model_id)
)
SELECT endpoint_id, deployed_model_id, labelled, mae AS metric_value, is_best,
  coalesce(mae < 0.9, false) AS passes_gate,
  CASE WHEN bool_or(is_best AND mae < 0.9) OVER (PARTITION BY endpoint_id)
    THEN CASE WHEN is_best THEN 100.0 ELSE 0.0 END ELSE traffic_percent END AS next_percent
FROM d
