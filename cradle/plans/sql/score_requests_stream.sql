-- The scoring stream's final result: one scored row per distinct request, as in batch.
SELECT * FROM {score_requests_batch} AS s
