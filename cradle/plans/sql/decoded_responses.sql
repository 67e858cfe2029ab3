-- Every response row with the predicted weight read by the app's decoding rules.
WITH t AS (
  SELECT *, CASE WHEN json_valid(response) THEN json_type(response) END AS jt
  FROM prediction_responses
), c AS (
  SELECT *, CASE
    WHEN jt IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(response AS JSON)
    WHEN jt = 'OBJECT' THEN CASE
      WHEN len(json_keys(response)) = 1
        THEN json_extract(response, '$."' || json_keys(response)[1] || '"')
      WHEN json_type(response, '$.value') IS NOT NULL THEN json_extract(response, '$.value')
      WHEN json_type(response, '$.prediction') IS NOT NULL
        THEN json_extract(response, '$.prediction')
      WHEN json_type(response, '$.result') IS NOT NULL THEN json_extract(response, '$.result')
      WHEN json_type(response, '$.weight') IS NOT NULL THEN json_extract(response, '$.weight')
      WHEN json_type(response, '$.output') IS NOT NULL THEN json_extract(response, '$.output')
      ELSE json_extract(response, '$."' || list_filter(json_keys(response), lambda k:
             json_type(response, '$."' || k || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
             OR (json_type(response, '$."' || k || '"') = 'VARCHAR'
                 AND regexp_matches(json_extract_string(response, '$."' || k || '"'),
                                    '^([0-9]+\.?[0-9]*|\.[0-9]+)$')))[1] || '"')
    END
    WHEN jt = 'ARRAY' THEN json_extract(response, '$[0]')
  END AS chosen
  FROM t
), p AS (
  SELECT *, CASE
    WHEN json_type(chosen) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
      THEN TRY_CAST(CAST(chosen AS VARCHAR) AS DOUBLE)
    WHEN json_type(chosen) = 'VARCHAR'
         AND regexp_matches(json_extract_string(chosen, '$'),
           '^[ \t\n\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r]*$')
      THEN TRY_CAST(trim(json_extract_string(chosen, '$'), E' \t\n\r') AS DOUBLE)
  END AS prediction
  FROM c
)
SELECT * EXCLUDE (jt, chosen), prediction IS NOT NULL AS decoded FROM p
