-- Codes of the code list: stripped, uppercased, blanks and comments dropped.
WITH c AS (
  SELECT upper(regexp_replace(line, '^[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+|[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+$', '', 'g')) AS code, line_no
  FROM target_lines
)
SELECT code, min(line_no) AS line_no FROM c
WHERE code IS NOT NULL AND code <> '' AND NOT starts_with(code, '#')
GROUP BY code
