-- The app's weight band, status, message, units and range position per response.
WITH d AS {decoded_responses}, b AS (
  SELECT *, CASE WHEN prediction IS NULL OR isnan(prediction) THEN NULL
                 WHEN prediction < 5.5 THEN 'Low' WHEN prediction > 8.5 THEN 'High'
                 ELSE 'Normal' END AS band
  FROM d
)
SELECT request_id, received_at, prediction, band,
  CASE band WHEN 'Normal' THEN 'success' WHEN 'Low' THEN 'warning' WHEN 'High' THEN 'warning'
  END AS status,
  CASE band WHEN 'Low' THEN 'This weight is below the normal range (5.5-8.5 lbs).'
            WHEN 'High' THEN 'This weight is above the normal range (5.5-8.5 lbs).'
            WHEN 'Normal' THEN 'This weight is within the normal range (5.5-8.5 lbs).' END
    AS message,
  CASE WHEN band IS NOT NULL THEN round(prediction, 2) END AS weight_lb,
  CASE WHEN band IS NOT NULL THEN round(prediction * 0.453592, 2) END AS weight_kg,
  CASE WHEN band IS NOT NULL THEN round(prediction * 16, 1) END AS weight_oz,
  CASE WHEN band IS NOT NULL THEN least(greatest(prediction - 5.5, 0), 3) / 3 END
    AS range_position
FROM b
