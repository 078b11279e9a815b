-- One stored answer per (source, request_key): the first landed response by
-- (fetched_at, response_id), kept even when it failed.
SELECT source, request_key, response_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at, error IS NULL AS ok, body
FROM point_responses
QUALIFY row_number() OVER (PARTITION BY source, request_key ORDER BY fetched_at, response_id) = 1
