-- Hazard attributes of the first flood feature of each key's latest usable
-- response; a key without a usable response keeps a row of nulls.
WITH r AS (
  SELECT request_key, response_id, fetched_at, body,
         error IS NULL AND body IS NOT NULL
         AND json_valid(body) AS ok
  FROM point_responses WHERE source = 'flood'
), k AS (
  SELECT request_key, arg_max(body, (fetched_at, response_id)) FILTER (WHERE ok) AS body
  FROM r GROUP BY request_key
), f AS (
  SELECT request_key, body,
         json_extract_string(body, '$.features[0].attributes.FLD_ZONE') AS fld_zone,
         json_extract_string(body, '$.features[0].attributes.ZONE_SUBTY') AS fld_zone_subty,
         json_extract_string(body, '$.features[0].attributes.SFHA_TF') AS sfha_tf
  FROM k
)
SELECT request_key,
       TRY_CAST(split_part(request_key, ',', 1) AS DOUBLE) AS lat,
       TRY_CAST(split_part(split_part(request_key, '|', 1), ',', 2) AS DOUBLE) AS lon,
       fld_zone, fld_zone_subty, sfha_tf,
       CASE WHEN body IS NULL THEN NULL
            WHEN fld_zone IS NULL OR fld_zone = '' THEN 0
            WHEN starts_with(upper(fld_zone), 'V') THEN 5
            WHEN upper(fld_zone) IN ('A', 'AE', 'AH', 'AO', 'AR', 'A99') THEN 4
            WHEN upper(fld_zone) = 'D' THEN 2
            WHEN upper(fld_zone) = 'X' THEN CASE WHEN contains(coalesce(fld_zone_subty, ''), '0.2') THEN 1 ELSE 0 END
            ELSE 3 END::INTEGER AS flood_risk_ord
FROM f
