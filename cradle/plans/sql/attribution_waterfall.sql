-- Baseline, ranked features and final total of each explanation, with running sums.
WITH e AS (SELECT row_number() OVER () AS eid, * FROM explanations),
x AS (
  SELECT eid, request_id, explained_at, baseline_output, i, features[i] AS f,
         feature_values[i] AS v, contributions[i] AS c
  FROM (SELECT *, unnest(range(1, len(features) + 1)) AS i FROM e)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY eid ORDER BY c DESC NULLS LAST, i) AS pos FROM x
), t AS (SELECT eid, sum(c) AS total FROM x GROUP BY eid)
SELECT request_id, explained_at, 0 AS position, 'Baseline_Score' AS feature, '--' AS value,
  baseline_output AS contribution, baseline_output AS cumulative FROM e
UNION ALL
SELECT request_id, explained_at, CAST(pos AS INTEGER), f, v, c,
  baseline_output + sum(COALESCE(c, 0)) OVER (PARTITION BY eid ORDER BY pos
                                              ROWS UNBOUNDED PRECEDING)
FROM r
UNION ALL
SELECT e.request_id, e.explained_at, CAST(len(e.features) + 1 AS INTEGER), 'Final_Prediction',
  '--', e.baseline_output + COALESCE(t.total, 0), e.baseline_output + COALESCE(t.total, 0)
FROM e LEFT JOIN t USING (eid)
