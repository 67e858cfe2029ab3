-- Training categories of every birth record.
SELECT record_id,
       CAST(is_male AS VARCHAR) AS is_male_str,
       CASE plurality WHEN 1 THEN 'Single(1)' WHEN 2 THEN 'Twins(2)'
            WHEN 3 THEN 'Triplets(3)' WHEN 4 THEN 'Quadruplets(4)'
            WHEN 5 THEN 'Quintuplets(5)' ELSE CAST(plurality AS VARCHAR) END
         AS plurality_category,
       COALESCE(CAST(cigarette_use AS VARCHAR), 'Unknown') AS cigarette_use_str,
       COALESCE(CAST(alcohol_use AS VARCHAR), 'Unknown') AS alcohol_use_str
FROM natality
