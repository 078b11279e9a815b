-- Matching dimension from the newest vintage, rows with coordinates only.
WITH g AS (
  SELECT * FROM places WHERE year = (SELECT max(year) FROM places) AND intptlat IS NOT NULL AND intptlong IS NOT NULL
), a AS (
  SELECT *, trim(regexp_replace(regexp_replace(regexp_replace(upper(name), '[.''`]', '', 'g'), '[^A-Z0-9 ]+', ' ', 'g'), ' +', ' ', 'g')) AS s0 FROM g
), b AS (
  SELECT *, trim(regexp_replace(trim(regexp_replace(s0, ' +(CITY|TOWN|VILLAGE|BOROUGH|CDP|MUNICIPALITY|TOWNSHIP|\(BALANCE\)|COMPREHENSIVE MUNICIPALITY|URBAN COUNTY|METRO GOVERNMENT|METROPOLITAN GOVERNMENT|CONSOLIDATED GOVERNMENT|UNIFIED GOVERNMENT)$', '')), ' +(CITY|TOWN|VILLAGE|BOROUGH|CDP|MUNICIPALITY|TOWNSHIP|\(BALANCE\)|COMPREHENSIVE MUNICIPALITY|URBAN COUNTY|METRO GOVERNMENT|METROPOLITAN GOVERNMENT|CONSOLIDATED GOVERNMENT|UNIFIED GOVERNMENT)$', '')) AS norm FROM a
)
SELECT geoid,
       upper(regexp_replace(usps, '^[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+|[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+$', '', 'g')) AS state,
       name AS place_name, intptlat AS lat, intptlong AS lon, aland / 1e6 AS land_area_sqkm,
       norm, replace(norm, ' ', '') AS nospace
FROM b
