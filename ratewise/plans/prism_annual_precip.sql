-- Annual precipitation normal: the sum, in line order, of the numeric last
-- fields of lines with at least four comma-separated fields, 1 decimal.
WITH r AS (
  SELECT request_key, arg_max(body, (fetched_at, response_id)) FILTER (WHERE error IS NULL AND body IS NOT NULL) AS body
  FROM point_responses WHERE source = 'prism' GROUP BY request_key
), a AS (
  SELECT request_key, regexp_split_to_array(body, '\r?\n|\r') AS arr FROM r WHERE body IS NOT NULL
), l AS (
  SELECT request_key, unnest(arr) AS ln, generate_subscripts(arr, 1) AS i FROM a
), v AS (
  SELECT request_key, i, string_split(regexp_replace(ln, '^\s+|\s+$', '', 'g'), ',') AS f FROM l
), n AS (
  SELECT request_key, i, TRY_CAST(f[-1] AS DOUBLE) AS x FROM v WHERE len(f) >= 4
), s AS (
  SELECT request_key, list_reduce(list(x ORDER BY i), lambda acc, y: acc + y) AS total
  FROM n WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY request_key
)
SELECT r.request_key, round_even(s.total * 10, 0) / 10 AS prism_ppt_annual_mm
FROM r LEFT JOIN s ON r.request_key = s.request_key
