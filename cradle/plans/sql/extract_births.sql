-- Birth records passing the year and plausibility filters, modelling columns only.
SELECT record_id, weight_pounds, is_male, mother_age, plurality, gestation_weeks,
       cigarette_use, alcohol_use, year, month, wday, state, mother_birth_state
FROM natality
WHERE year > 2000 AND weight_pounds > 0 AND mother_age > 0 AND plurality > 0
  AND gestation_weeks > 19
