-- Each feature's contribution, looked up by name, in its own column.
SELECT request_id, explained_at, deployed_model_id,
  contributions[list_position(features, 'is_male')] AS is_male,
  contributions[list_position(features, 'mother_age')] AS mother_age,
  contributions[list_position(features, 'plurality')] AS plurality,
  contributions[list_position(features, 'gestation_weeks')] AS gestation_weeks,
  contributions[list_position(features, 'cigarette_use')] AS cigarette_use,
  contributions[list_position(features, 'alcohol_use')] AS alcohol_use
FROM explanations
