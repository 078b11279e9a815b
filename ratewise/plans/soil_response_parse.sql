-- Per soil key: component count, dominant (first-row) drainage and depth and
-- the percent-weighted mean depth of the latest usable response; any
-- non-numeric percent or depth other than blank voids the whole point.
WITH r AS (
  SELECT request_key, response_id, fetched_at, body,
         error IS NULL AND body IS NOT NULL
         AND json_valid(body) AS ok
  FROM point_responses WHERE source = 'soil'
), k AS (
  SELECT request_key, arg_max(body, (fetched_at, response_id)) FILTER (WHERE ok) AS body
  FROM r GROUP BY request_key
), t AS (
  SELECT request_key, TRY_CAST(json_extract(body, '$.Table') AS VARCHAR[][]) AS tbl FROM k
), c AS (
  SELECT request_key,
         list_transform(tbl, lambda row: {
           'pct': CASE WHEN row[2] IS NULL OR row[2] = '' THEN 0.0 ELSE TRY_CAST(row[2] AS DOUBLE) END,
           'depth': CASE WHEN row[4] IS NULL OR row[4] = '' THEN NULL ELSE TRY_CAST(row[4] AS DOUBLE) END,
           'drainage': row[3],
           'bad': (row[2] IS NOT NULL AND row[2] <> '' AND coalesce(isnan(TRY_CAST(row[2] AS DOUBLE)), true))
               OR (row[4] IS NOT NULL AND row[4] <> '' AND coalesce(isnan(TRY_CAST(row[4] AS DOUBLE)), true))
         }) AS comps
  FROM t
), w AS (
  SELECT request_key, comps,
         len(comps) > 0 AND NOT list_bool_or(list_transform(comps, lambda x: x.bad)) AS valid,
         list_filter(comps, lambda x: x.depth IS NOT NULL) AS wd
  FROM c
), s AS (
  SELECT *, list_reduce(list_prepend(0.0, list_transform(wd, lambda x: x.pct * x.depth)), lambda a, b: a + b) AS num,
            list_reduce(list_prepend(0.0, list_transform(wd, lambda x: x.pct)), lambda a, b: a + b) AS den
  FROM w
)
SELECT request_key,
       CASE WHEN valid THEN len(comps) END::INTEGER AS n_soil_components,
       CASE WHEN valid THEN comps[1].drainage END AS drainage_class_dom,
       CASE WHEN valid THEN comps[1].depth END AS wtdepannmin_dom,
       CASE WHEN valid AND den > 0 THEN round_even(num / den * 100, 0) / 100 END AS wtdepannmin_wavg
FROM s
