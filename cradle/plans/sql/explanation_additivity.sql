-- Completeness of each explanation and the gap to its returned prediction.
WITH e AS (SELECT row_number() OVER () AS eid, * FROM explanations),
x AS (
  SELECT eid, features[i] AS f, contributions[i] AS c
  FROM (SELECT *, unnest(range(1, len(features) + 1)) AS i FROM e)
), k AS (
  SELECT eid, bool_and(ok) AS complete FROM (
    SELECT eid, name, count(*) FILTER (WHERE f = name) = 1
                      AND count(*) FILTER (WHERE f = name AND c IS NOT NULL) = 1 AS ok
    FROM x, (VALUES ('is_male'), ('mother_age'), ('plurality'), ('gestation_weeks'),
                    ('cigarette_use'), ('alcohol_use')) AS n(name)
    GROUP BY eid, name)
  GROUP BY eid
)
SELECT request_id, explained_at, CAST(len(features) AS INTEGER) AS features_listed,
  COALESCE(k.complete, false) AS complete,
  COALESCE(list_sum(contributions), 0) AS contribution_sum,
  instance_output - baseline_output - COALESCE(list_sum(contributions), 0) AS gap
FROM e LEFT JOIN k USING (eid)
