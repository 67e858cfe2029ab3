-- Traffic split per endpoint after a full rollout to the newest deployment.
WITH d AS (
  SELECT endpoint_id, deployed_model_id,
    row_number() OVER (PARTITION BY endpoint_id
                       ORDER BY create_time DESC NULLS LAST, deployed_model_id) = 1 AS is_target,
    count(*) OVER (PARTITION BY endpoint_id) AS n
  FROM deployments
), s AS (
  SELECT endpoint_id, deployed_model_id, is_target,
    CASE WHEN n = 1 THEN 100.0 WHEN is_target THEN 100.0 ELSE (100.0 - 100.0) / (n - 1) END
      AS share_percent, n
  FROM d
), o AS (
  SELECT *, sum(share_percent) OVER (PARTITION BY endpoint_id
      ORDER BY is_target DESC, deployed_model_id ROWS UNBOUNDED PRECEDING) AS running,
    row_number() OVER (PARTITION BY endpoint_id ORDER BY is_target DESC, deployed_model_id) AS pos
  FROM s
)
SELECT endpoint_id, deployed_model_id, is_target, share_percent,
  running - share_percent AS lo, CASE WHEN pos = n THEN 100.0 ELSE running END AS hi
FROM o
