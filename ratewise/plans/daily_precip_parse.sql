-- Daily precipitation per point from the latest usable climate text of each
-- key: numeric (year, yday, prcp) lines, the last line winning a repeated day.
WITH k AS (
  SELECT request_key, arg_max(body, (fetched_at, response_id)) FILTER (WHERE error IS NULL AND body IS NOT NULL) AS body
  FROM point_responses WHERE source = 'daymet' GROUP BY request_key
), a AS (
  SELECT request_key, regexp_split_to_array(body, '\r?\n|\r') AS arr FROM k WHERE body IS NOT NULL
), l AS (
  SELECT request_key, unnest(arr) AS ln, generate_subscripts(arr, 1) AS i FROM a
), n AS (
  SELECT request_key, i,
         TRY_CAST(string_split(ln, ',')[1] AS DOUBLE) AS y,
         TRY_CAST(string_split(ln, ',')[2] AS DOUBLE) AS d,
         TRY_CAST(string_split(ln, ',')[3] AS DOUBLE) AS v
  FROM l WHERE len(string_split(ln, ',')) >= 3
), g AS (
  SELECT request_key, i, v AS prcp,
         CAST(make_date(CAST(trunc(y) AS INTEGER), 1, 1) + CAST(trunc(d) AS INTEGER) - 1 AS DATE) AS day,
         TRY_CAST(split_part(request_key, ',', 1) AS DOUBLE) AS lat,
         TRY_CAST(split_part(split_part(request_key, '|', 1), ',', 2) AS DOUBLE) AS lon
  FROM n
  WHERE NOT isnan(y) AND NOT isnan(d) AND NOT isnan(v) AND y >= 1 AND y < 10000 AND abs(d) < 4000000
)
SELECT lat, lon, day, arg_max(prcp, (request_key, i)) AS prcp
FROM g GROUP BY lat, lon, day
