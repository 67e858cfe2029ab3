-- Report labels of the encoded request features.
WITH e AS {encode_requests}
SELECT request_id,
  CASE is_male WHEN 'true' THEN 'BOY' WHEN 'false' THEN 'GIRL' END AS sex_label,
  CASE cigarette_use_str WHEN 'true' THEN 'SMOKING' WHEN 'false' THEN 'NO SMOKING'
       WHEN 'Unknown' THEN 'UNKNOWN' END AS smoking_label,
  CASE alcohol_use_str WHEN 'true' THEN 'DRINKING' WHEN 'false' THEN 'NO DRINKING'
       WHEN 'Unknown' THEN 'UNKNOWN' END AS drinking_label,
  upper(plurality_category) AS plurality_label
FROM e
