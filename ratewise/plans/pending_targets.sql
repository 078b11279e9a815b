-- Listed codes with no listing row and no fetched page yet.
WITH c AS (
  SELECT upper(regexp_replace(line, '^[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+|[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+$', '', 'g')) AS code, line_no
  FROM target_lines
), t AS (
  SELECT code, min(line_no) AS line_no FROM c
  WHERE code IS NOT NULL AND code <> '' AND NOT starts_with(code, '#') GROUP BY code
), done AS (
  SELECT upper(regexp_replace(clli_query, '^[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+|[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+$', '', 'g')) AS code FROM prefix_rows
  UNION
  SELECT upper(regexp_replace(clli_query, '^[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+|[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+$', '', 'g')) FROM result_pages
  WHERE http_status = 200 AND html IS NOT NULL
)
SELECT code, line_no FROM t WHERE code NOT IN (SELECT code FROM done WHERE code IS NOT NULL)
