-- Listing rows that can vote: names and states stripped of white space,
-- placeholder localities dropped, code state from switch-code letters 5-6.
WITH s AS (
  SELECT row_id, clli_query, clli, npa_nxx,
         regexp_replace(state, '^[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+|[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+$', '', 'g') AS state,
         regexp_replace(rate_center, '^[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+|[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+$', '', 'g') AS rate_center
  FROM prefix_rows
)
SELECT row_id, clli_query, clli, npa_nxx, state, rate_center,
       CASE WHEN length(clli) >= 6 THEN upper(substr(clli, 5, 2)) END AS code_state,
       coalesce(upper(state) = CASE WHEN length(clli) >= 6 THEN upper(substr(clli, 5, 2)) END, false) AS in_code_state
FROM s
WHERE rate_center IS NOT NULL AND upper(rate_center) NOT IN ('XXXXXXXXXX', '', 'N/A', 'NA')
