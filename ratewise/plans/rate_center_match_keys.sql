-- Normalized, expanded and space-free match keys of every distinct locality name.
WITH names AS (
  SELECT DISTINCT regexp_replace(rate_center, '^[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+|[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+$', '', 'g') AS rate_center, CAST(NULL AS VARCHAR) AS state
  FROM prefix_rows WHERE rate_center IS NOT NULL
), centers AS (
  SELECT state, rate_center FROM names WHERE rate_center IS NOT NULL
), keyed AS (
  SELECT state, rate_center, norm, expanded, replace(expanded, ' ', '') AS nospace
  FROM (
    SELECT state, rate_center, norm,
           array_to_string(list_transform(string_split(norm, ' '), lambda t:
             CASE WHEN t IN ('SPG', 'SPGS', 'SPRG', 'SPR', 'PT', 'PNT', 'PRT', 'HTS', 'HGTS', 'HT', 'FLS', 'FL', 'MT', 'MTN', 'MTNS', 'FT', 'FRT', 'ST', 'STE', 'GRV', 'GRDN', 'GDNS', 'VLY', 'VLG', 'VL', 'CTR', 'CTY', 'CO', 'BCH', 'BRG', 'BR', 'CRK', 'CK', 'LK', 'LKS', 'RDG', 'RVR', 'RIV', 'JCT', 'JCTN', 'PK', 'PRK', 'PKWY', 'HLS', 'HL', 'ISL', 'IS', 'SPRNG', 'PLNS', 'PLN', 'N', 'S', 'E', 'W', 'NW', 'NE', 'SW', 'SE', 'PRARI', 'PRAIRI', 'PRA', 'CTRL', 'TWP') THEN
               CASE t
                 WHEN 'SPG' THEN 'SPRINGS'
                 WHEN 'SPGS' THEN 'SPRINGS'
                 WHEN 'SPRG' THEN 'SPRINGS'
                 WHEN 'SPR' THEN 'SPRINGS'
                 WHEN 'PT' THEN 'POINT'
                 WHEN 'PNT' THEN 'POINT'
                 WHEN 'PRT' THEN 'PORT'
                 WHEN 'HTS' THEN 'HEIGHTS'
                 WHEN 'HGTS' THEN 'HEIGHTS'
                 WHEN 'HT' THEN 'HEIGHTS'
                 WHEN 'FLS' THEN 'FALLS'
                 WHEN 'FL' THEN 'FALLS'
                 WHEN 'MT' THEN 'MOUNT'
                 WHEN 'MTN' THEN 'MOUNTAIN'
                 WHEN 'MTNS' THEN 'MOUNTAINS'
                 WHEN 'FT' THEN 'FORT'
                 WHEN 'FRT' THEN 'FORT'
                 WHEN 'ST' THEN 'SAINT'
                 WHEN 'STE' THEN 'SAINTE'
                 WHEN 'GRV' THEN 'GROVE'
                 WHEN 'GRDN' THEN 'GARDEN'
                 WHEN 'GDNS' THEN 'GARDENS'
                 WHEN 'VLY' THEN 'VALLEY'
                 WHEN 'VLG' THEN 'VILLAGE'
                 WHEN 'VL' THEN 'VILLE'
                 WHEN 'CTR' THEN 'CENTER'
                 WHEN 'CTY' THEN 'CITY'
                 WHEN 'CO' THEN 'COUNTY'
                 WHEN 'BCH' THEN 'BEACH'
                 WHEN 'BRG' THEN 'BRIDGE'
                 WHEN 'BR' THEN 'BRANCH'
                 WHEN 'CRK' THEN 'CREEK'
                 WHEN 'CK' THEN 'CREEK'
                 WHEN 'LK' THEN 'LAKE'
                 WHEN 'LKS' THEN 'LAKES'
                 WHEN 'RDG' THEN 'RIDGE'
                 WHEN 'RVR' THEN 'RIVER'
                 WHEN 'RIV' THEN 'RIVER'
                 WHEN 'JCT' THEN 'JUNCTION'
                 WHEN 'JCTN' THEN 'JUNCTION'
                 WHEN 'PK' THEN 'PARK'
                 WHEN 'PRK' THEN 'PARK'
                 WHEN 'PKWY' THEN 'PARKWAY'
                 WHEN 'HLS' THEN 'HILLS'
                 WHEN 'HL' THEN 'HILL'
                 WHEN 'ISL' THEN 'ISLAND'
                 WHEN 'IS' THEN 'ISLAND'
                 WHEN 'SPRNG' THEN 'SPRING'
                 WHEN 'PLNS' THEN 'PLAINS'
                 WHEN 'PLN' THEN 'PLAIN'
                 WHEN 'N' THEN 'NORTH'
                 WHEN 'S' THEN 'SOUTH'
                 WHEN 'E' THEN 'EAST'
                 WHEN 'W' THEN 'WEST'
                 WHEN 'NW' THEN 'NORTHWEST'
                 WHEN 'NE' THEN 'NORTHEAST'
                 WHEN 'SW' THEN 'SOUTHWEST'
                 WHEN 'SE' THEN 'SOUTHEAST'
                 WHEN 'PRARI' THEN 'PRAIRIE'
                 WHEN 'PRAIRI' THEN 'PRAIRIE'
                 WHEN 'PRA' THEN 'PRAIRIE'
                 WHEN 'CTRL' THEN 'CENTRAL'
                 WHEN 'TWP' THEN 'TOWNSHIP'
               END
                  WHEN length(t) > 7 AND suffix(t, 'SPRINGS') AND length(t) - 7 >= 4 THEN left(t, length(t) - 7) || ' SPRINGS'
                  WHEN length(t) > 7 AND suffix(t, 'MOUNTAIN') AND length(t) - 8 >= 4 THEN left(t, length(t) - 8) || ' MOUNTAIN'
                  WHEN length(t) > 7 AND suffix(t, 'JUNCTION') AND length(t) - 8 >= 4 THEN left(t, length(t) - 8) || ' JUNCTION'
                  WHEN length(t) > 7 AND suffix(t, 'PRAIRIE') AND length(t) - 7 >= 4 THEN left(t, length(t) - 7) || ' PRAIRIE'
                  WHEN length(t) > 7 AND suffix(t, 'HEIGHTS') AND length(t) - 7 >= 4 THEN left(t, length(t) - 7) || ' HEIGHTS'
                  WHEN length(t) > 7 AND suffix(t, 'VILLAGE') AND length(t) - 7 >= 4 THEN left(t, length(t) - 7) || ' VILLAGE'
                  WHEN length(t) > 7 AND suffix(t, 'VALLEY') AND length(t) - 6 >= 4 THEN left(t, length(t) - 6) || ' VALLEY'
                  WHEN length(t) > 7 AND suffix(t, 'ISLAND') AND length(t) - 6 >= 4 THEN left(t, length(t) - 6) || ' ISLAND'
                  WHEN length(t) > 7 AND suffix(t, 'CENTER') AND length(t) - 6 >= 4 THEN left(t, length(t) - 6) || ' CENTER'
                  WHEN length(t) > 7 AND suffix(t, 'BRANCH') AND length(t) - 6 >= 4 THEN left(t, length(t) - 6) || ' BRANCH'
                  WHEN length(t) > 7 AND suffix(t, 'BRIDGE') AND length(t) - 6 >= 4 THEN left(t, length(t) - 6) || ' BRIDGE'
                  WHEN length(t) > 7 AND suffix(t, 'CREEK') AND length(t) - 5 >= 4 THEN left(t, length(t) - 5) || ' CREEK'
                  WHEN length(t) > 7 AND suffix(t, 'POINT') AND length(t) - 5 >= 4 THEN left(t, length(t) - 5) || ' POINT'
                  WHEN length(t) > 7 AND suffix(t, 'BEACH') AND length(t) - 5 >= 4 THEN left(t, length(t) - 5) || ' BEACH'
                  WHEN length(t) > 7 AND suffix(t, 'FALLS') AND length(t) - 5 >= 4 THEN left(t, length(t) - 5) || ' FALLS'
                  WHEN length(t) > 7 AND suffix(t, 'GROVE') AND length(t) - 5 >= 4 THEN left(t, length(t) - 5) || ' GROVE'
                  WHEN length(t) > 7 AND suffix(t, 'RIDGE') AND length(t) - 5 >= 4 THEN left(t, length(t) - 5) || ' RIDGE'
                  WHEN length(t) > 7 AND suffix(t, 'RIVER') AND length(t) - 5 >= 4 THEN left(t, length(t) - 5) || ' RIVER'
                  WHEN length(t) > 7 AND suffix(t, 'PLAINS') AND length(t) - 6 >= 4 THEN left(t, length(t) - 6) || ' PLAINS'
                  WHEN length(t) > 7 AND suffix(t, 'FOREST') AND length(t) - 6 >= 4 THEN left(t, length(t) - 6) || ' FOREST'
                  WHEN length(t) > 7 AND suffix(t, 'MEADOW') AND length(t) - 6 >= 4 THEN left(t, length(t) - 6) || ' MEADOW'
                  WHEN length(t) > 7 AND suffix(t, 'GARDEN') AND length(t) - 6 >= 4 THEN left(t, length(t) - 6) || ' GARDEN'
                  WHEN length(t) > 7 AND suffix(t, 'HARBOR') AND length(t) - 6 >= 4 THEN left(t, length(t) - 6) || ' HARBOR'
                  WHEN length(t) > 7 AND suffix(t, 'LANDING') AND length(t) - 7 >= 4 THEN left(t, length(t) - 7) || ' LANDING'
                  WHEN length(t) > 7 AND suffix(t, 'STATION') AND length(t) - 7 >= 4 THEN left(t, length(t) - 7) || ' STATION'
                  WHEN length(t) > 7 AND suffix(t, 'CROSSING') AND length(t) - 8 >= 4 THEN left(t, length(t) - 8) || ' CROSSING'
                  WHEN length(t) > 7 AND suffix(t, 'SPG') AND length(t) - 3 >= 5 THEN left(t, length(t) - 3) || ' SPRINGS'
                  WHEN length(t) > 7 AND suffix(t, 'SPGS') AND length(t) - 4 >= 5 THEN left(t, length(t) - 4) || ' SPRINGS'
                  WHEN length(t) > 7 AND suffix(t, 'SPRG') AND length(t) - 4 >= 5 THEN left(t, length(t) - 4) || ' SPRINGS'
                  WHEN length(t) > 7 AND suffix(t, 'HTS') AND length(t) - 3 >= 5 THEN left(t, length(t) - 3) || ' HEIGHTS'
                  WHEN length(t) > 7 AND suffix(t, 'HGTS') AND length(t) - 4 >= 5 THEN left(t, length(t) - 4) || ' HEIGHTS'
                  WHEN length(t) > 7 AND suffix(t, 'PRARI') AND length(t) - 5 >= 5 THEN left(t, length(t) - 5) || ' PRAIRIE'
                  WHEN length(t) > 7 AND suffix(t, 'PRAIRI') AND length(t) - 6 >= 5 THEN left(t, length(t) - 6) || ' PRAIRIE'
                  WHEN length(t) > 7 AND suffix(t, 'JCT') AND length(t) - 3 >= 5 THEN left(t, length(t) - 3) || ' JUNCTION'
                  WHEN length(t) > 7 AND suffix(t, 'JCTN') AND length(t) - 4 >= 5 THEN left(t, length(t) - 4) || ' JUNCTION'
                  WHEN length(t) > 7 AND suffix(t, 'VLY') AND length(t) - 3 >= 5 THEN left(t, length(t) - 3) || ' VALLEY'
                  WHEN length(t) > 7 AND suffix(t, 'VLG') AND length(t) - 3 >= 5 THEN left(t, length(t) - 3) || ' VILLAGE'
                  WHEN length(t) > 7 AND suffix(t, 'CTR') AND length(t) - 3 >= 5 THEN left(t, length(t) - 3) || ' CENTER'
                  WHEN length(t) > 7 AND suffix(t, 'MTN') AND length(t) - 3 >= 5 THEN left(t, length(t) - 3) || ' MOUNTAIN'
                  WHEN length(t) > 7 AND suffix(t, 'PKWY') AND length(t) - 4 >= 5 THEN left(t, length(t) - 4) || ' PARKWAY'
                  ELSE t END), ' ') AS expanded
    FROM (SELECT state, rate_center, trim(regexp_replace(trim(regexp_replace(trim(regexp_replace(regexp_replace(regexp_replace(upper(rate_center), '[.''`]', '', 'g'), '[^A-Z0-9 ]+', ' ', 'g'), ' +', ' ', 'g')), ' +(CITY|TOWN|VILLAGE|BOROUGH|CDP|MUNICIPALITY|TOWNSHIP|\(BALANCE\)|COMPREHENSIVE MUNICIPALITY|URBAN COUNTY|METRO GOVERNMENT|METROPOLITAN GOVERNMENT|CONSOLIDATED GOVERNMENT|UNIFIED GOVERNMENT)$', '')), ' +(CITY|TOWN|VILLAGE|BOROUGH|CDP|MUNICIPALITY|TOWNSHIP|\(BALANCE\)|COMPREHENSIVE MUNICIPALITY|URBAN COUNTY|METRO GOVERNMENT|METROPOLITAN GOVERNMENT|CONSOLIDATED GOVERNMENT|UNIFIED GOVERNMENT)$', '')) AS norm FROM centers)
  )
)
SELECT rate_center, norm, expanded, nospace FROM keyed
