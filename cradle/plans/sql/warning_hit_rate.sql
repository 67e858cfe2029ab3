-- Served weight bands against the bands of the weights reported after birth.
WITH o AS (
  SELECT request_id, arg_max(coalesce(weight_pounds, 0), reported_at) AS y FROM birth_outcomes GROUP BY request_id
), p AS (
  SELECT d.deployed_model_id,
    CASE WHEN d.prediction < 5.5 THEN 'Low' WHEN d.prediction > 8.5 THEN 'High' ELSE 'Normal' END AS said,
    CASE WHEN o.y < 5.5 THEN 'Low' WHEN o.y > 8.5 THEN 'High' ELSE 'Normal' END AS was
  FROM {decoded_responses} d JOIN o USING (request_id)
  WHERE isfinite(d.prediction) AND o.y > 0 AND isfinite(o.y)
), c AS (
  SELECT m.deployed_model_id, b.band, count(*) FILTER (WHERE said = band) AS predicted,
    count(*) FILTER (WHERE was = band) AS actual, count(*) FILTER (WHERE said = band AND was = band) AS correct
  FROM p m CROSS JOIN (VALUES ('Low'), ('Normal'), ('High')) b(band) GROUP BY 1, 2
)
SELECT *, correct / nullif(predicted, 0) AS precision, correct / nullif(actual, 0) AS recall FROM c
