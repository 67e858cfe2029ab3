-- Client spellings mapped to the training vocabulary, one row per request.
WITH r AS (
  SELECT DISTINCT ON (request_id) * FROM prediction_requests
), n AS (
  SELECT request_id, endpoint_id, client,
         lower(trim(is_male, ' ')) AS sex,
         trim(mother_age, ' ') AS age,
         lower(trim(plurality, ' ')) AS plur,
         trim(gestation_weeks, ' ') AS ges,
         lower(trim(cigarette_use, ' ')) AS cig,
         lower(trim(alcohol_use, ' ')) AS alc
  FROM r
), k AS (
  SELECT *,
    CASE
      WHEN regexp_extract(plur, '\(([0-9]+)\)', 1) <> ''
        THEN TRY_CAST(regexp_extract(plur, '\(([0-9]+)\)', 1) AS BIGINT)
      WHEN regexp_matches(plur, '^(single|twins|triplets|quadruplets|quintuplets)')
        THEN CASE regexp_extract(plur, '^(single|twins|triplets|quadruplets|quintuplets)', 1)
               WHEN 'single' THEN 1 WHEN 'twins' THEN 2 WHEN 'triplets' THEN 3
               WHEN 'quadruplets' THEN 4 ELSE 5 END
      WHEN regexp_matches(plur, '^[0-9]+(\.0*)?$') THEN CAST(TRY_CAST(plur AS DOUBLE) AS BIGINT)
    END AS plur_count
  FROM n
)
SELECT request_id, endpoint_id, client,
  CASE WHEN sex IN ('true', '1', 'boy', 'male') THEN 'true'
       WHEN sex IN ('false', '0', 'girl', 'female') THEN 'false' END AS is_male,
  CASE WHEN regexp_matches(age, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
       THEN TRY_CAST(age AS DOUBLE) END AS mother_age,
  CASE plur_count WHEN 1 THEN 'Single(1)' WHEN 2 THEN 'Twins(2)' WHEN 3 THEN 'Triplets(3)'
       WHEN 4 THEN 'Quadruplets(4)' WHEN 5 THEN 'Quintuplets(5)'
       ELSE CAST(plur_count AS VARCHAR) END AS plurality_category,
  CASE WHEN regexp_matches(ges, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
       THEN TRY_CAST(ges AS DOUBLE) END AS gestation_weeks,
  CASE WHEN cig IN ('true', '1', 'yes') THEN 'true' WHEN cig IN ('false', '0', 'no') THEN 'false'
       ELSE 'Unknown' END AS cigarette_use_str,
  CASE WHEN alc IN ('true', '1', 'yes') THEN 'true' WHEN alc IN ('false', '0', 'no') THEN 'false'
       ELSE 'Unknown' END AS alcohol_use_str
FROM k
