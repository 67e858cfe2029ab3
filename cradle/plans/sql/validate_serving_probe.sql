-- Per endpoint: requests, valid ones, and how their predictions came out.
WITH s AS {score_requests_batch}
SELECT endpoint_id, count(*) AS requests, count(*) FILTER (WHERE valid) AS valid,
  count(*) FILTER (WHERE valid AND prediction IS NOT NULL AND isfinite(prediction)) AS scored,
  count(*) FILTER (WHERE valid AND prediction IS NULL) AS null_predictions,
  count(*) FILTER (WHERE prediction IS NOT NULL AND NOT isfinite(prediction)) AS non_finite,
  count(*) FILTER (WHERE valid) > 0 AND
  count(*) FILTER (WHERE valid AND prediction IS NOT NULL AND isfinite(prediction))
    = count(*) FILTER (WHERE valid) AS passed
FROM s GROUP BY endpoint_id
