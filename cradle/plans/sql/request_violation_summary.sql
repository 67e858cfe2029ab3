-- Daily invalid requests per endpoint and per violated rule.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, sent_at FROM prediction_requests),
e AS {encode_requests}, v AS {validate_requests}
SELECT e.endpoint_id, CAST(r.sent_at AT TIME ZONE 'UTC' AS DATE) AS day,
  count(*) AS requests, count(*) FILTER (WHERE NOT v.valid) AS invalid,
  count(*) FILTER (WHERE list_contains(v.violations, 'is_male')) AS bad_is_male,
  count(*) FILTER (WHERE list_contains(v.violations, 'mother_age')) AS bad_mother_age,
  count(*) FILTER (WHERE list_contains(v.violations, 'plurality')) AS bad_plurality,
  count(*) FILTER (WHERE list_contains(v.violations, 'gestation_weeks')) AS bad_gestation_weeks
FROM e JOIN v USING (request_id) JOIN r USING (request_id)
GROUP BY 1, 2
