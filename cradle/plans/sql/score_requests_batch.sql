-- Fixed reference model, band, units, range position and risks per request.
WITH e AS {encode_requests}, v AS {validate_requests}, r AS {risk_flags}, s AS (
  SELECT e.request_id, e.endpoint_id, v.valid, r.risks,
    CASE WHEN v.valid THEN (800 + 30 * (e.gestation_weeks - 39) + 2 * (e.mother_age - 30)
      - 50 * (CASE WHEN regexp_extract(e.plurality_category, '\(([0-9]+)\)$', 1) <> ''
                   THEN TRY_CAST(regexp_extract(e.plurality_category, '\(([0-9]+)\)$', 1) AS BIGINT)
                   ELSE TRY_CAST(e.plurality_category AS BIGINT) END - 1)
      + CASE WHEN e.is_male = 'true' THEN 25 ELSE 0 END
      - CASE WHEN e.cigarette_use_str = 'true' THEN 40 ELSE 0 END) / 100.0 END AS prediction
  FROM e JOIN v USING (request_id) JOIN r USING (request_id)
)
SELECT request_id, endpoint_id, valid, prediction,
  CASE WHEN prediction < 5.5 THEN 'Low' WHEN prediction > 8.5 THEN 'High'
       WHEN prediction IS NOT NULL THEN 'Normal' END AS band,
  CASE WHEN prediction < 5.5 OR prediction > 8.5 THEN 'warning'
       WHEN prediction IS NOT NULL THEN 'success' END AS status,
  round(prediction * 0.453592, 2) AS weight_kg,
  round(prediction * 16, 1) AS weight_oz,
  CASE WHEN prediction IS NOT NULL THEN least(greatest(prediction - 5.5, 0), 3) / 3 END
    AS range_position,
  CASE WHEN valid THEN risks END AS risks
FROM s
