-- Per deployed model and feature: how much the attributions move predictions.
WITH x AS (
  SELECT deployed_model_id, features[i] AS feature, contributions[i] AS c
  FROM (SELECT *, unnest(range(1, len(features) + 1)) AS i FROM explanations)
)
SELECT deployed_model_id, feature, count(*) AS entries, avg(abs(c)) AS mean_abs_contribution,
  avg(c) AS mean_contribution, avg(CASE WHEN c > 0 THEN 1.0 ELSE 0.0 END) AS positive_share
FROM x WHERE c IS NOT NULL GROUP BY 1, 2
