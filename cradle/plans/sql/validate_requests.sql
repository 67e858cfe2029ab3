-- Violated input domains of each encoded request, in rule order.
WITH e AS {encode_requests}
SELECT request_id,
  len(v) = 0 AS valid, v AS violations
FROM (
  SELECT request_id, list_filter([
    CASE WHEN is_male IS NULL THEN 'is_male' END,
    CASE WHEN mother_age IS NULL OR NOT (mother_age BETWEEN 12 AND 60) THEN 'mother_age' END,
    CASE WHEN plurality_category IS NULL OR plurality_category NOT IN
      ('Single(1)', 'Twins(2)', 'Triplets(3)', 'Quadruplets(4)', 'Quintuplets(5)')
      THEN 'plurality' END,
    CASE WHEN gestation_weeks IS NULL OR NOT (gestation_weeks BETWEEN 20 AND 45)
      THEN 'gestation_weeks' END], lambda x: x IS NOT NULL) AS v
  FROM e
)
