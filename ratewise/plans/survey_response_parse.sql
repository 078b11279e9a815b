-- Raw estimate and margin strings per geography and survey code, from the
-- latest parseable response of each (tier, state, year, table kind).
WITH p AS (
  SELECT tier, state_fips, year, table_kind, fetched_at, response_id,
         CASE WHEN json_valid(body) THEN TRY_CAST(CAST(body AS JSON) AS VARCHAR[][]) END AS tbl
  FROM survey_responses
  WHERE error IS NULL AND body IS NOT NULL
), latest AS (
  SELECT tier, year, table_kind, tbl[1] AS header, tbl[2:] AS data
  FROM p WHERE tbl IS NOT NULL AND len(tbl) >= 1
  QUALIFY row_number() OVER (PARTITION BY tier, state_fips, year, table_kind
                             ORDER BY fetched_at DESC, response_id DESC) = 1
), g AS (
  SELECT tier, year, table_kind, header, unnest(data) AS r FROM latest
), geo AS (
  SELECT *,
         CASE WHEN tier = 'state' THEN r[list_position(header, 'state')]
              ELSE r[list_position(header, 'state')] ||
                   CASE WHEN tier = 'place' THEN r[list_position(header, 'place')]
                        WHEN tier = 'county' THEN r[list_position(header, 'county')] END
         END AS geoid,
         r[list_position(header, 'NAME')] AS acs_name,
         generate_series(1, len(header)) AS pos
  FROM g
), cols AS (
  SELECT *, header[pos] AS name FROM (SELECT tier, year, table_kind, header, r, geoid, acs_name, unnest(pos) AS pos FROM geo)
)
SELECT tier, year, geoid, table_kind,
       left(name, length(name) - 1) AS code,
       acs_name,
       r[pos] AS estimate,
       r[list_position(header, left(name, length(name) - 1) || 'M')] AS margin
FROM cols
WHERE ends_with(name, 'E') AND list_position(header, left(name, length(name) - 1) || 'M') IS NOT NULL
