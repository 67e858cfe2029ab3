-- Raw request values the encoding cannot map, with how many requests carried each.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM prediction_requests),
e AS {encode_requests}, j AS (
  SELECT r.*, e.is_male AS e_sex, e.mother_age AS e_age, e.plurality_category AS e_plur,
    e.gestation_weeks AS e_ges, e.cigarette_use_str AS e_cig, e.alcohol_use_str AS e_alc
  FROM r JOIN e USING (request_id)
), u AS (
  SELECT 'is_male' AS feature, is_male AS raw_value FROM j
  WHERE is_male IS NOT NULL AND e_sex IS NULL
  UNION ALL SELECT 'mother_age', mother_age FROM j
  WHERE mother_age IS NOT NULL AND e_age IS NULL
  UNION ALL SELECT 'plurality', plurality FROM j
  WHERE plurality IS NOT NULL AND e_plur IS NULL
  UNION ALL SELECT 'gestation_weeks', gestation_weeks FROM j
  WHERE gestation_weeks IS NOT NULL AND e_ges IS NULL
  UNION ALL SELECT 'cigarette_use', cigarette_use FROM j
  WHERE cigarette_use IS NOT NULL AND e_cig = 'Unknown'
    AND lower(trim(cigarette_use, ' ')) <> 'unknown'
  UNION ALL SELECT 'alcohol_use', alcohol_use FROM j
  WHERE alcohol_use IS NOT NULL AND e_alc = 'Unknown'
    AND lower(trim(alcohol_use, ' ')) <> 'unknown'
)
SELECT feature, raw_value, count(*) AS requests FROM u GROUP BY 1, 2
