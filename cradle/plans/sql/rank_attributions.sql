-- Feature attributions of each explanation ranked by signed contribution.
WITH e AS (SELECT row_number() OVER () AS eid, * FROM explanations),
x AS (
  SELECT eid, request_id, explained_at, i, features[i] AS feature,
         feature_values[i] AS value, contributions[i] AS contribution
  FROM (SELECT *, unnest(range(1, len(features) + 1)) AS i FROM e)
)
SELECT request_id, explained_at,
  CAST(row_number() OVER (PARTITION BY eid ORDER BY contribution DESC NULLS LAST, i) AS INTEGER)
    AS rank, feature, value, contribution
FROM x
