-- Place-name matching keys: punctuation removed, type suffix stripped twice.
WITH a AS (
  SELECT geoid, year, name,
         trim(regexp_replace(regexp_replace(regexp_replace(upper(name), '[.''`]', '', 'g'), '[^A-Z0-9 ]+', ' ', 'g'), ' +', ' ', 'g')) AS s0
  FROM places
), b AS (
  SELECT *, trim(regexp_replace(s0, ' +(CITY|TOWN|VILLAGE|BOROUGH|CDP|MUNICIPALITY|TOWNSHIP|\(BALANCE\)|COMPREHENSIVE MUNICIPALITY|URBAN COUNTY|METRO GOVERNMENT|METROPOLITAN GOVERNMENT|CONSOLIDATED GOVERNMENT|UNIFIED GOVERNMENT)$', '')) AS s1 FROM a
), c AS (
  SELECT *, trim(regexp_replace(s1, ' +(CITY|TOWN|VILLAGE|BOROUGH|CDP|MUNICIPALITY|TOWNSHIP|\(BALANCE\)|COMPREHENSIVE MUNICIPALITY|URBAN COUNTY|METRO GOVERNMENT|METROPOLITAN GOVERNMENT|CONSOLIDATED GOVERNMENT|UNIFIED GOVERNMENT)$', '')) AS norm FROM b
)
SELECT geoid, year, name, norm, replace(norm, ' ', '') AS nospace FROM c
