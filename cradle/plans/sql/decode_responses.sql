-- The predicted weight read from each logged response, by the app's decoding rules.
WITH d AS {decoded_responses}
SELECT request_id, received_at, deployed_model_id, prediction, decoded FROM d
