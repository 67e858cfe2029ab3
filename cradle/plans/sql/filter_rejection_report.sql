-- Rows failing each extraction rule (null fails), and rows passing all.
WITH f AS (
  SELECT NOT COALESCE(year > 2000, false) AS f_year,
         NOT COALESCE(weight_pounds > 0, false) AS f_weight,
         NOT COALESCE(mother_age > 0, false) AS f_age,
         NOT COALESCE(plurality > 0, false) AS f_plurality,
         NOT COALESCE(gestation_weeks > 19, false) AS f_gestation
  FROM natality
)
SELECT 'year' AS rule, count(*) FILTER (WHERE f_year) AS rows FROM f
UNION ALL SELECT 'weight_pounds', count(*) FILTER (WHERE f_weight) FROM f
UNION ALL SELECT 'mother_age', count(*) FILTER (WHERE f_age) FROM f
UNION ALL SELECT 'plurality', count(*) FILTER (WHERE f_plurality) FROM f
UNION ALL SELECT 'gestation_weeks', count(*) FILTER (WHERE f_gestation) FROM f
UNION ALL SELECT 'kept', count(*) FILTER (WHERE NOT (f_year OR f_weight OR f_age
                                                      OR f_plurality OR f_gestation)) FROM f
