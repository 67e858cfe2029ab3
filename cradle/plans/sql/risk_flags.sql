-- Pregnancy risk factors of each encoded request, in the app's order.
WITH e AS {encode_requests}, k AS (
  SELECT *, CASE WHEN regexp_extract(plurality_category, '\(([0-9]+)\)$', 1) <> ''
                 THEN TRY_CAST(regexp_extract(plurality_category, '\(([0-9]+)\)$', 1) AS BIGINT)
                 ELSE TRY_CAST(plurality_category AS BIGINT) END AS k
  FROM e
)
SELECT request_id, list_filter([
  CASE WHEN cigarette_use_str = 'true' THEN 'Cigarette use during pregnancy' END,
  CASE WHEN alcohol_use_str = 'true' THEN 'Alcohol use during pregnancy' END,
  CASE WHEN gestation_weeks < 37 THEN 'Premature birth (< 37 weeks)' END,
  CASE WHEN k > 1 THEN 'Multiple birth (' || CASE k WHEN 2 THEN 'Twins' WHEN 3 THEN 'Triplets'
       WHEN 4 THEN 'Quadruplets' WHEN 5 THEN 'Quintuplets' ELSE plurality_category END || ')'
  END], lambda x: x IS NOT NULL) AS risks
FROM k
