-- Feature rows of the waterfall marked as positive or negative contributions.
WITH w AS {attribution_waterfall}
SELECT request_id, explained_at, position, feature, contribution,
  CASE WHEN contribution < 0 THEN 'Negative Contribution'
       WHEN contribution IS NOT NULL THEN 'Positive Contribution' END AS direction
FROM w WHERE NOT (feature IN ('Baseline_Score', 'Final_Prediction') AND value = '--')
