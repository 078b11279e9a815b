-- The locality dimension joined to its geography, soil and weather tables.
WITH s AS (
  SELECT row_id, clli_query, clli, npa_nxx,
         regexp_replace(state, '^[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+|[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+$', '', 'g') AS st,
         regexp_replace(rate_center, '^[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+|[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+$', '', 'g') AS rc,
         CASE WHEN length(clli) >= 6 THEN upper(substr(clli, 5, 2)) END AS code_state
  FROM prefix_rows
  WHERE clli IS NOT NULL
), v AS (
  SELECT *, coalesce(upper(st) = code_state, false) AS ins,
         CASE WHEN len(regexp_extract_all(coalesce(npa_nxx, ''), '\d+')) > 0
              THEN list_transform(regexp_extract_all(coalesce(npa_nxx, ''), '\d+'), lambda x: CAST(x AS HUGEINT))
              ELSE [CAST(9999 AS HUGEINT)] END AS npa
  FROM s
  WHERE rc IS NOT NULL AND upper(rc) NOT IN ('XXXXXXXXXX', '', 'N/A', 'NA')
), p AS (
  SELECT *, bool_or(ins) OVER (PARTITION BY clli_query, clli) AS has_in FROM v
), cand AS (
  SELECT clli_query, clli, rc, any_value(has_in) AS has_in, count(*) AS votes,
         min({'npa': npa, 'rid': row_id}) AS best
  FROM p WHERE ins = has_in
  GROUP BY clli_query, clli, rc
), c2 AS (
  SELECT *, max(votes) OVER w AS top, sum(votes) OVER w AS pool_size,
         votes = max(votes) OVER w AS is_tied,
         starts_with(upper(rc), upper(substr(clli, 1, 3))) AS is_pref
  FROM cand WINDOW w AS (PARTITION BY clli_query, clli)
), c3 AS (
  SELECT *, sum(CAST(is_tied AS INT)) OVER w AS n_tied,
         sum(CAST(is_tied AND is_pref AS INT)) OVER w AS n_pt
  FROM c2 WINDOW w AS (PARTITION BY clli_query, clli)
), resolved AS (
  SELECT clli_query, clli,
         CASE WHEN length(clli) >= 6 THEN upper(substr(clli, 5, 2)) END AS state,
         arg_min(rc, best) FILTER (WHERE is_tied AND (n_pt = 0 OR is_pref)) AS rate_center,
         map(list(rc ORDER BY votes DESC, rc), list(votes ORDER BY votes DESC, rc)) AS rate_center_fd,
         CASE WHEN any_value(n_tied) = 1 THEN CASE WHEN any_value(has_in) THEN 'state_filtered' ELSE 'majority' END
              WHEN any_value(n_pt) = 1 THEN 'place_prefix'
              ELSE 'lowest_npa' END AS resolution_method,
         round_even(any_value(top) / any_value(pool_size) * 1000, 0) / 1000 AS confidence,
         any_value(pool_size) AS n_prefixes
  FROM c3
  GROUP BY clli_query, clli
),
centers AS (
  SELECT DISTINCT state, rate_center FROM resolved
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
), gaz AS (
  SELECT geoid, upper(regexp_replace(usps, '^[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+|[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+$', '', 'g')) AS g_state,
         name AS place_name, intptlat AS lat, intptlong AS lon, aland / 1e6 AS area, norm, replace(norm, ' ', '') AS nospace
  FROM (SELECT *, trim(regexp_replace(trim(regexp_replace(trim(regexp_replace(regexp_replace(regexp_replace(upper(name), '[.''`]', '', 'g'), '[^A-Z0-9 ]+', ' ', 'g'), ' +', ' ', 'g')), ' +(CITY|TOWN|VILLAGE|BOROUGH|CDP|MUNICIPALITY|TOWNSHIP|\(BALANCE\)|COMPREHENSIVE MUNICIPALITY|URBAN COUNTY|METRO GOVERNMENT|METROPOLITAN GOVERNMENT|CONSOLIDATED GOVERNMENT|UNIFIED GOVERNMENT)$', '')), ' +(CITY|TOWN|VILLAGE|BOROUGH|CDP|MUNICIPALITY|TOWNSHIP|\(BALANCE\)|COMPREHENSIVE MUNICIPALITY|URBAN COUNTY|METRO GOVERNMENT|METROPOLITAN GOVERNMENT|CONSOLIDATED GOVERNMENT|UNIFIED GOVERNMENT)$', '')) AS norm FROM places)
  WHERE year = (SELECT max(year) FROM places) AND intptlat IS NOT NULL AND intptlong IS NOT NULL
), by_norm AS (
  SELECT g_state, norm AS k, arg_min({'geoid': geoid, 'place_name': place_name, 'lat': lat, 'lon': lon, 'area': area}, geoid) AS hit
  FROM gaz GROUP BY g_state, norm
), by_nospace AS (
  SELECT g_state, nospace AS k, arg_min({'geoid': geoid, 'place_name': place_name, 'lat': lat, 'lon': lon, 'area': area}, geoid) AS hit
  FROM gaz GROUP BY g_state, nospace
), m AS (
  SELECT c.state, c.rate_center,
         CASE WHEN c.rate_center IS NULL OR trim(c.rate_center) = '' THEN 'no_rate_center'
              WHEN regexp_matches(upper(c.rate_center), '\b(ARPT|AIRPORT|XXXX+|TANDEM|TOLL|WIRELESS|UNKNOWN|N/?A)\b') THEN 'non_place'
              WHEN c.state NOT IN (SELECT g_state FROM gaz WHERE g_state IS NOT NULL) OR c.state IS NULL THEN 'no_state_candidates'
              WHEN e.hit IS NOT NULL THEN 'exact'
              WHEN x.hit IS NOT NULL THEN 'expanded'
              WHEN n.hit IS NOT NULL THEN 'expanded_nospace'
              ELSE 'needs_fuzzy' END AS method,
         e.hit AS h1, x.hit AS h2, n.hit AS h3
  FROM keyed c
  LEFT JOIN by_norm e ON e.g_state = c.state AND e.k = c.norm
  LEFT JOIN by_norm x ON x.g_state = c.state AND x.k = c.expanded
  LEFT JOIN by_nospace n ON n.g_state = c.state AND n.k = c.nospace
), h AS (
  SELECT state, rate_center, method,
         CASE method WHEN 'exact' THEN h1 WHEN 'expanded' THEN h2 WHEN 'expanded_nospace' THEN h3 END AS hit
  FROM m
), geo AS (
  SELECT state, rate_center, hit.lat AS lat, hit.lon AS lon, hit.place_name AS place_name, hit.geoid AS geoid,
         round_even(hit.area * 10000, 0) / 10000 AS land_area_sqkm, method AS geo_match_method,
         CASE WHEN hit IS NOT NULL THEN 100.0 END AS geo_match_score
  FROM h
), cty AS (
  SELECT upper(regexp_replace(usps, '^[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+|[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+$', '', 'g')) AS c_state, geoid, name, intptlat AS clat, intptlong AS clon
  FROM counties WHERE intptlat IS NOT NULL AND intptlong IS NOT NULL
), best AS (
  SELECT g.state, g.lat, g.lon,
         arg_min({'geoid': c.geoid, 'name': c.name},
                 ((c.clon - g.lon) * cos(radians((g.lat + c.clat) / 2))) * ((c.clon - g.lon) * cos(radians((g.lat + c.clat) / 2)))
                 + (c.clat - g.lat) * (c.clat - g.lat)) AS c
  FROM (SELECT DISTINCT state, lat, lon FROM geo WHERE lat IS NOT NULL AND lon IS NOT NULL) g
  JOIN cty c ON g.state = c.c_state
  GROUP BY g.state, g.lat, g.lon
), fips(usps, code) AS (
  VALUES ('AL', '01'), ('AK', '02'), ('AZ', '04'), ('AR', '05'), ('CA', '06'), ('CO', '08'), ('CT', '09'), ('DE', '10'), ('DC', '11'), ('FL', '12'), ('GA', '13'), ('HI', '15'), ('ID', '16'), ('IL', '17'), ('IN', '18'), ('IA', '19'), ('KS', '20'), ('KY', '21'), ('LA', '22'), ('ME', '23'), ('MD', '24'), ('MA', '25'), ('MI', '26'), ('MN', '27'), ('MS', '28'), ('MO', '29'), ('MT', '30'), ('NE', '31'), ('NV', '32'), ('NH', '33'), ('NJ', '34'), ('NM', '35'), ('NY', '36'), ('NC', '37'), ('ND', '38'), ('OH', '39'), ('OK', '40'), ('OR', '41'), ('PA', '42'), ('RI', '44'), ('SC', '45'), ('SD', '46'), ('TN', '47'), ('TX', '48'), ('UT', '49'), ('VT', '50'), ('VA', '51'), ('WA', '53'), ('WV', '54'), ('WI', '55'), ('WY', '56'), ('PR', '72')
), clean AS (
  WITH parsed AS (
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
  ),
  measures(measure, code) AS (
    VALUES ('population', 'B01003_001'), ('median_household_income', 'B19013_001'),
           ('median_age', 'B01002_001'), ('median_home_value', 'B25077_001'),
           ('median_gross_rent', 'B25064_001'), ('pct_owner_occupied', 'S2501_C02_001'),
           ('pct_bachelors_plus', 'S1501_C02_015'), ('pct_hs_or_higher', 'S1501_C02_014'),
           ('pct_poverty', 'S1701_C03_001'), ('pct_unemployed', 'S2301_C04_001'),
           ('pct_labor_force', 'S2301_C02_001'), ('pct_broadband', 'S2801_C02_014'),
           ('pct_no_internet', 'S2801_C02_019'), ('pct_has_computer', 'S2801_C02_002'),
           ('mean_commute_minutes', 'S0801_C01_046'), ('race_total', 'B03002_001'),
           ('race_white_nh', 'B03002_003'), ('race_black_nh', 'B03002_004'),
           ('race_asian_nh', 'B03002_006'), ('race_hispanic', 'B03002_012')
  ),
  named AS (
    SELECT p.*, m.measure, TRY_CAST(p.estimate AS DOUBLE) AS e, TRY_CAST(p.margin AS DOUBLE) AS mg
    FROM parsed p JOIN measures m ON p.code = m.code
  ), names AS (
    SELECT tier, year, geoid,
           coalesce(any_value(acs_name) FILTER (WHERE table_kind = 'detail' AND acs_name IS NOT NULL),
                    any_value(acs_name) FILTER (WHERE acs_name IS NOT NULL)) AS acs_name
    FROM named GROUP BY tier, year, geoid
  ), clean AS (
    SELECT n.tier, n.year, n.geoid, names.acs_name, n.measure,
           CASE WHEN isnan(e) OR e IN (-666666666, -999999999, -888888888, -555555555, -333333333) THEN NULL ELSE e END AS estimate,
           CASE WHEN isnan(mg) OR mg IN (-666666666, -999999999, -888888888, -555555555, -333333333) THEN NULL ELSE mg END AS moe
    FROM named n JOIN names ON n.tier = names.tier AND n.year = names.year AND n.geoid IS NOT DISTINCT FROM names.geoid
  )
  SELECT tier, year, geoid, acs_name, measure, estimate, moe FROM clean
), tiers AS (
  SELECT tier, geoid, any_value(acs_name) AS acs_name,
         max(estimate) FILTER (WHERE measure = 'population') AS population,
         max(moe) FILTER (WHERE measure = 'population') AS population_moe,
         max(estimate) FILTER (WHERE measure = 'median_household_income') AS median_household_income,
         max(moe) FILTER (WHERE measure = 'median_household_income') AS median_household_income_moe,
         max(estimate) FILTER (WHERE measure = 'median_age') AS median_age,
         max(moe) FILTER (WHERE measure = 'median_age') AS median_age_moe,
         max(estimate) FILTER (WHERE measure = 'pct_bachelors_plus') AS pct_bachelors_plus,
         max(moe) FILTER (WHERE measure = 'pct_bachelors_plus') AS pct_bachelors_plus_moe,
         max(estimate) FILTER (WHERE measure = 'pct_poverty') AS pct_poverty,
         max(moe) FILTER (WHERE measure = 'pct_poverty') AS pct_poverty_moe,
         max(estimate) FILTER (WHERE measure = 'pct_broadband') AS pct_broadband,
         max(moe) FILTER (WHERE measure = 'pct_broadband') AS pct_broadband_moe
  FROM clean WHERE year = 2023 GROUP BY tier, geoid
), tier_rows AS (
  SELECT *,
         CASE WHEN population <> 0 AND population_moe IS NOT NULL THEN round_even(abs(population_moe / population) * 1000, 0) / 1000 END AS population_moe_ratio,
         CASE WHEN median_household_income <> 0 AND median_household_income_moe IS NOT NULL THEN round_even(abs(median_household_income_moe / median_household_income) * 1000, 0) / 1000 END AS median_household_income_moe_ratio,
         CASE WHEN median_age <> 0 AND median_age_moe IS NOT NULL THEN round_even(abs(median_age_moe / median_age) * 1000, 0) / 1000 END AS median_age_moe_ratio,
         CASE WHEN pct_bachelors_plus <> 0 AND pct_bachelors_plus_moe IS NOT NULL THEN round_even(abs(pct_bachelors_plus_moe / pct_bachelors_plus) * 1000, 0) / 1000 END AS pct_bachelors_plus_moe_ratio,
         CASE WHEN pct_poverty <> 0 AND pct_poverty_moe IS NOT NULL THEN round_even(abs(pct_poverty_moe / pct_poverty) * 1000, 0) / 1000 END AS pct_poverty_moe_ratio,
         CASE WHEN pct_broadband <> 0 AND pct_broadband_moe IS NOT NULL THEN round_even(abs(pct_broadband_moe / pct_broadband) * 1000, 0) / 1000 END AS pct_broadband_moe_ratio
  FROM tiers
), loc AS (
  SELECT g.*, b.c.geoid AS county_geoid, b.c.name AS county_name, f.code AS state_geoid
  FROM geo g
  LEFT JOIN best b ON g.state = b.state AND g.lat = b.lat AND g.lon = b.lon
  LEFT JOIN fips f ON upper(regexp_replace(g.state, '^[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+|[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+$', '', 'g')) = f.usps
), fallback AS (
  SELECT l.*,
         CASE WHEN p.geoid IS NOT NULL THEN 'place' WHEN c.geoid IS NOT NULL THEN 'county'
              WHEN s.geoid IS NOT NULL THEN 'state' ELSE 'none' END AS geo_level,
         CASE WHEN p.geoid IS NOT NULL THEN p.acs_name WHEN c.geoid IS NOT NULL THEN c.acs_name WHEN s.geoid IS NOT NULL THEN s.acs_name END AS acs_name,
         CASE WHEN p.geoid IS NOT NULL THEN p.population WHEN c.geoid IS NOT NULL THEN c.population WHEN s.geoid IS NOT NULL THEN s.population END AS population,
         CASE WHEN p.geoid IS NOT NULL THEN p.population_moe WHEN c.geoid IS NOT NULL THEN c.population_moe WHEN s.geoid IS NOT NULL THEN s.population_moe END AS population_moe,
         CASE WHEN p.geoid IS NOT NULL THEN p.population_moe_ratio WHEN c.geoid IS NOT NULL THEN c.population_moe_ratio WHEN s.geoid IS NOT NULL THEN s.population_moe_ratio END AS population_moe_ratio,
         CASE WHEN p.geoid IS NOT NULL THEN p.median_household_income WHEN c.geoid IS NOT NULL THEN c.median_household_income WHEN s.geoid IS NOT NULL THEN s.median_household_income END AS median_household_income,
         CASE WHEN p.geoid IS NOT NULL THEN p.median_household_income_moe WHEN c.geoid IS NOT NULL THEN c.median_household_income_moe WHEN s.geoid IS NOT NULL THEN s.median_household_income_moe END AS median_household_income_moe,
         CASE WHEN p.geoid IS NOT NULL THEN p.median_household_income_moe_ratio WHEN c.geoid IS NOT NULL THEN c.median_household_income_moe_ratio WHEN s.geoid IS NOT NULL THEN s.median_household_income_moe_ratio END AS median_household_income_moe_ratio,
         CASE WHEN p.geoid IS NOT NULL THEN p.median_age WHEN c.geoid IS NOT NULL THEN c.median_age WHEN s.geoid IS NOT NULL THEN s.median_age END AS median_age,
         CASE WHEN p.geoid IS NOT NULL THEN p.median_age_moe WHEN c.geoid IS NOT NULL THEN c.median_age_moe WHEN s.geoid IS NOT NULL THEN s.median_age_moe END AS median_age_moe,
         CASE WHEN p.geoid IS NOT NULL THEN p.median_age_moe_ratio WHEN c.geoid IS NOT NULL THEN c.median_age_moe_ratio WHEN s.geoid IS NOT NULL THEN s.median_age_moe_ratio END AS median_age_moe_ratio,
         CASE WHEN p.geoid IS NOT NULL THEN p.pct_bachelors_plus WHEN c.geoid IS NOT NULL THEN c.pct_bachelors_plus WHEN s.geoid IS NOT NULL THEN s.pct_bachelors_plus END AS pct_bachelors_plus,
         CASE WHEN p.geoid IS NOT NULL THEN p.pct_bachelors_plus_moe WHEN c.geoid IS NOT NULL THEN c.pct_bachelors_plus_moe WHEN s.geoid IS NOT NULL THEN s.pct_bachelors_plus_moe END AS pct_bachelors_plus_moe,
         CASE WHEN p.geoid IS NOT NULL THEN p.pct_bachelors_plus_moe_ratio WHEN c.geoid IS NOT NULL THEN c.pct_bachelors_plus_moe_ratio WHEN s.geoid IS NOT NULL THEN s.pct_bachelors_plus_moe_ratio END AS pct_bachelors_plus_moe_ratio,
         CASE WHEN p.geoid IS NOT NULL THEN p.pct_poverty WHEN c.geoid IS NOT NULL THEN c.pct_poverty WHEN s.geoid IS NOT NULL THEN s.pct_poverty END AS pct_poverty,
         CASE WHEN p.geoid IS NOT NULL THEN p.pct_poverty_moe WHEN c.geoid IS NOT NULL THEN c.pct_poverty_moe WHEN s.geoid IS NOT NULL THEN s.pct_poverty_moe END AS pct_poverty_moe,
         CASE WHEN p.geoid IS NOT NULL THEN p.pct_poverty_moe_ratio WHEN c.geoid IS NOT NULL THEN c.pct_poverty_moe_ratio WHEN s.geoid IS NOT NULL THEN s.pct_poverty_moe_ratio END AS pct_poverty_moe_ratio,
         CASE WHEN p.geoid IS NOT NULL THEN p.pct_broadband WHEN c.geoid IS NOT NULL THEN c.pct_broadband WHEN s.geoid IS NOT NULL THEN s.pct_broadband END AS pct_broadband,
         CASE WHEN p.geoid IS NOT NULL THEN p.pct_broadband_moe WHEN c.geoid IS NOT NULL THEN c.pct_broadband_moe WHEN s.geoid IS NOT NULL THEN s.pct_broadband_moe END AS pct_broadband_moe,
         CASE WHEN p.geoid IS NOT NULL THEN p.pct_broadband_moe_ratio WHEN c.geoid IS NOT NULL THEN c.pct_broadband_moe_ratio WHEN s.geoid IS NOT NULL THEN s.pct_broadband_moe_ratio END AS pct_broadband_moe_ratio
  FROM loc l
  LEFT JOIN (SELECT * FROM tier_rows WHERE tier = 'place') p ON l.geoid = p.geoid
  LEFT JOIN (SELECT * FROM tier_rows WHERE tier = 'county') c ON l.county_geoid = c.geoid
  LEFT JOIN (SELECT * FROM tier_rows WHERE tier = 'state') s ON l.state_geoid = s.geoid
), gwide AS (
  SELECT r.clli_query, r.clli, r.state, r.rate_center, r.confidence, r.n_prefixes,
         f.lat, f.lon, f.place_name, f.geoid, f.land_area_sqkm, f.geo_match_method, f.geo_match_score, f.county_geoid, f.county_name, f.state_geoid, f.geo_level, f.acs_name, f.population, f.population_moe, f.population_moe_ratio, f.median_household_income, f.median_household_income_moe, f.median_household_income_moe_ratio, f.median_age, f.median_age_moe, f.median_age_moe_ratio, f.pct_bachelors_plus, f.pct_bachelors_plus_moe, f.pct_bachelors_plus_moe_ratio, f.pct_poverty, f.pct_poverty_moe, f.pct_poverty_moe_ratio, f.pct_broadband, f.pct_broadband_moe, f.pct_broadband_moe_ratio
  FROM resolved r LEFT JOIN fallback f ON r.state = f.state AND r.rate_center = f.rate_center
), gaz_table AS (
  SELECT state, rate_center,
         arg_min(lat, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE lat IS NOT NULL) AS lat,
         arg_min(lon, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE lon IS NOT NULL) AS lon,
         arg_min(place_name, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE place_name IS NOT NULL) AS place_name,
         arg_min(geoid, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE geoid IS NOT NULL) AS geoid,
         arg_min(land_area_sqkm, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE land_area_sqkm IS NOT NULL) AS land_area_sqkm,
         arg_min(geo_match_method, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE geo_match_method IS NOT NULL) AS geo_match_method,
         arg_min(geo_match_score, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE geo_match_score IS NOT NULL) AS geo_match_score,
         arg_min(county_geoid, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE county_geoid IS NOT NULL) AS county_geoid,
         arg_min(county_name, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE county_name IS NOT NULL) AS county_name,
         arg_min(state_geoid, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE state_geoid IS NOT NULL) AS state_geoid,
         arg_min(geo_level, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE geo_level IS NOT NULL) AS geo_level,
         arg_min(acs_name, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE acs_name IS NOT NULL) AS acs_name,
         arg_min(population, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE population IS NOT NULL) AS population,
         arg_min(population_moe, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE population_moe IS NOT NULL) AS population_moe,
         arg_min(population_moe_ratio, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE population_moe_ratio IS NOT NULL) AS population_moe_ratio,
         arg_min(median_household_income, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE median_household_income IS NOT NULL) AS median_household_income,
         arg_min(median_household_income_moe, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE median_household_income_moe IS NOT NULL) AS median_household_income_moe,
         arg_min(median_household_income_moe_ratio, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE median_household_income_moe_ratio IS NOT NULL) AS median_household_income_moe_ratio,
         arg_min(median_age, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE median_age IS NOT NULL) AS median_age,
         arg_min(median_age_moe, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE median_age_moe IS NOT NULL) AS median_age_moe,
         arg_min(median_age_moe_ratio, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE median_age_moe_ratio IS NOT NULL) AS median_age_moe_ratio,
         arg_min(pct_bachelors_plus, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE pct_bachelors_plus IS NOT NULL) AS pct_bachelors_plus,
         arg_min(pct_bachelors_plus_moe, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE pct_bachelors_plus_moe IS NOT NULL) AS pct_bachelors_plus_moe,
         arg_min(pct_bachelors_plus_moe_ratio, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE pct_bachelors_plus_moe_ratio IS NOT NULL) AS pct_bachelors_plus_moe_ratio,
         arg_min(pct_poverty, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE pct_poverty IS NOT NULL) AS pct_poverty,
         arg_min(pct_poverty_moe, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE pct_poverty_moe IS NOT NULL) AS pct_poverty_moe,
         arg_min(pct_poverty_moe_ratio, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE pct_poverty_moe_ratio IS NOT NULL) AS pct_poverty_moe_ratio,
         arg_min(pct_broadband, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE pct_broadband IS NOT NULL) AS pct_broadband,
         arg_min(pct_broadband_moe, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE pct_broadband_moe IS NOT NULL) AS pct_broadband_moe,
         arg_min(pct_broadband_moe_ratio, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE pct_broadband_moe_ratio IS NOT NULL) AS pct_broadband_moe_ratio
  FROM gwide WHERE state IS NOT NULL AND rate_center IS NOT NULL
  GROUP BY state, rate_center
), flood AS (
  WITH r AS (
    SELECT request_key, response_id, fetched_at, body,
           error IS NULL AND body IS NOT NULL
           AND json_valid(body) AS ok
    FROM point_responses WHERE source = 'flood'
  ), k AS (
    SELECT request_key, arg_max(body, (fetched_at, response_id)) FILTER (WHERE ok) AS body
    FROM r GROUP BY request_key
  ), f AS (
    SELECT request_key, body,
           json_extract_string(body, '$.features[0].attributes.FLD_ZONE') AS fld_zone,
           json_extract_string(body, '$.features[0].attributes.ZONE_SUBTY') AS fld_zone_subty,
           json_extract_string(body, '$.features[0].attributes.SFHA_TF') AS sfha_tf
    FROM k
  )
  SELECT request_key,
         TRY_CAST(split_part(request_key, ',', 1) AS DOUBLE) AS lat,
         TRY_CAST(split_part(split_part(request_key, '|', 1), ',', 2) AS DOUBLE) AS lon,
         fld_zone, fld_zone_subty, sfha_tf,
         CASE WHEN body IS NULL THEN NULL
              WHEN fld_zone IS NULL OR fld_zone = '' THEN 0
              WHEN starts_with(upper(fld_zone), 'V') THEN 5
              WHEN upper(fld_zone) IN ('A', 'AE', 'AH', 'AO', 'AR', 'A99') THEN 4
              WHEN upper(fld_zone) = 'D' THEN 2
              WHEN upper(fld_zone) = 'X' THEN CASE WHEN contains(coalesce(fld_zone_subty, ''), '0.2') THEN 1 ELSE 0 END
              ELSE 3 END::INTEGER AS flood_risk_ord
  FROM f
), soil AS (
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
), prism AS (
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
), fk AS (
  SELECT lat AS klat, lon AS klon,
         arg_min({'fld_zone': fld_zone, 'fld_zone_subty': fld_zone_subty, 'sfha_tf': sfha_tf,
                  'flood_risk_ord': flood_risk_ord}, request_key) AS v
  FROM flood WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
), sk AS (
  SELECT TRY_CAST(split_part(request_key, ',', 1) AS DOUBLE) AS klat,
         TRY_CAST(split_part(split_part(request_key, '|', 1), ',', 2) AS DOUBLE) AS klon,
         arg_min({'wtdepannmin_dom': wtdepannmin_dom, 'wtdepannmin_wavg': wtdepannmin_wavg,
                  'drainage_class_dom': drainage_class_dom, 'n_soil_components': n_soil_components}, request_key) AS v
  FROM soil GROUP BY 1, 2 HAVING klat IS NOT NULL AND klon IS NOT NULL
), pk AS (
  SELECT TRY_CAST(split_part(request_key, ',', 1) AS DOUBLE) AS klat,
         TRY_CAST(split_part(split_part(request_key, '|', 1), ',', 2) AS DOUBLE) AS klon,
         arg_min(prism_ppt_annual_mm, request_key) AS v
  FROM prism GROUP BY 1, 2 HAVING klat IS NOT NULL AND klon IS NOT NULL
), pc AS (
  SELECT g.state, g.rate_center, g.lat, g.lon,
         f.v.fld_zone AS fld_zone, f.v.fld_zone_subty AS fld_zone_subty, f.v.sfha_tf AS sfha_tf,
         f.v.flood_risk_ord AS flood_risk_ord, s.v.wtdepannmin_dom AS wtdepannmin_dom,
         s.v.wtdepannmin_wavg AS wtdepannmin_wavg, s.v.drainage_class_dom AS drainage_class_dom,
         s.v.n_soil_components AS n_soil_components, p.v AS prism_ppt_annual_mm
  FROM geo g
  LEFT JOIN fk f ON f.klat = CAST(printf('%.5f', g.lat) AS DOUBLE) AND f.klon = CAST(printf('%.5f', g.lon) AS DOUBLE)
  LEFT JOIN sk s ON s.klat = CAST(printf('%.5f', g.lat) AS DOUBLE) AND s.klon = CAST(printf('%.5f', g.lon) AS DOUBLE)
  LEFT JOIN pk p ON p.klat = CAST(printf('%.4f', g.lat) AS DOUBLE) AND p.klon = CAST(printf('%.4f', g.lon) AS DOUBLE)
), jd AS (
  SELECT entry_id, upper(state) AS state, rate_center, job_date,
         CASE WHEN regexp_full_match(job_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(job_date AS DATE) END AS job_day
  FROM job_dates
), daily AS (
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
), series AS (
  SELECT lat AS klat, lon AS klon, day,
         max(prcp) AS prcp
  FROM daily GROUP BY 1, 2, 3
), dated AS (
  SELECT j.entry_id, j.state, j.rate_center, j.job_date, j.job_day, g.lat, g.lon
  FROM jd j JOIN geo g ON j.state = g.state AND j.rate_center = g.rate_center
  WHERE g.lat IS NOT NULL AND g.lon IS NOT NULL
), hits AS (
  SELECT d.entry_id, s.day = d.job_day AS is_job_day, s.prcp
  FROM dated d JOIN series s
    ON s.klat = CAST(printf('%.4f', d.lat) AS DOUBLE) AND s.klon = CAST(printf('%.4f', d.lon) AS DOUBLE)
   AND s.day BETWEEN d.job_day - 3 AND d.job_day
), sums AS (
  SELECT entry_id, max(prcp) FILTER (WHERE is_job_day) AS jobday, sum(prcp) AS total, count(prcp) AS n
  FROM hits GROUP BY entry_id
), wide AS (
  SELECT r.clli_query, r.clli, r.state, r.rate_center, r.resolution_method, r.confidence, r.n_prefixes,
         g.lat, g.lon, g.place_name, g.geoid, g.geo_match_method
  FROM resolved r LEFT JOIN geo g ON r.state = g.state AND r.rate_center = g.rate_center
), reps AS (
  SELECT state, rate_center, count(DISTINCT clli) AS n_clli,
         arg_min(resolution_method, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE resolution_method IS NOT NULL) AS resolution_method,
         arg_min(confidence, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE confidence IS NOT NULL) AS confidence,
         arg_min(n_prefixes, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE n_prefixes IS NOT NULL) AS n_prefixes,
         arg_min(lat, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE lat IS NOT NULL) AS lat,
         arg_min(lon, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE lon IS NOT NULL) AS lon,
         arg_min(place_name, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE place_name IS NOT NULL) AS place_name,
         arg_min(geoid, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE geoid IS NOT NULL) AS geoid,
         arg_min(geo_match_method, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE geo_match_method IS NOT NULL) AS geo_match_method
  FROM wide WHERE state IS NOT NULL AND rate_center IS NOT NULL
  GROUP BY state, rate_center
), dated_rows AS (
  SELECT d.state, d.rate_center, d.entry_id, d.job_date, p.prism_ppt_annual_mm, s.jobday AS precip_jobday_mm,
         CASE WHEN s.n > 0 THEN round_even(s.total * 100, 0) / 100 END AS precip_3d_sum_mm
  FROM dated d LEFT JOIN sums s ON d.entry_id = s.entry_id
  LEFT JOIN pc p ON d.state = p.state AND d.rate_center = p.rate_center
), weather AS (
  SELECT * FROM dated_rows
  UNION ALL
  SELECT r.state, r.rate_center, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), p.prism_ppt_annual_mm,
         CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
  FROM reps r LEFT JOIN pc p ON r.state = p.state AND r.rate_center = p.rate_center
  WHERE NOT EXISTS (SELECT 1 FROM dated_rows d WHERE d.state = r.state AND d.rate_center = r.rate_center)
), swide AS (
  SELECT r.clli_query, r.clli, r.state, r.rate_center, r.confidence, r.n_prefixes, p.fld_zone, p.fld_zone_subty, p.sfha_tf, p.flood_risk_ord, p.wtdepannmin_dom, p.wtdepannmin_wavg, p.drainage_class_dom, p.n_soil_components
  FROM resolved r LEFT JOIN pc p ON r.state = p.state AND r.rate_center = p.rate_center
), soil_table AS (
  SELECT state, rate_center,
         arg_min(fld_zone, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE fld_zone IS NOT NULL) AS fld_zone,
         arg_min(fld_zone_subty, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE fld_zone_subty IS NOT NULL) AS fld_zone_subty,
         arg_min(sfha_tf, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE sfha_tf IS NOT NULL) AS sfha_tf,
         arg_min(flood_risk_ord, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE flood_risk_ord IS NOT NULL) AS flood_risk_ord,
         arg_min(wtdepannmin_dom, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE wtdepannmin_dom IS NOT NULL) AS wtdepannmin_dom,
         arg_min(wtdepannmin_wavg, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE wtdepannmin_wavg IS NOT NULL) AS wtdepannmin_wavg,
         arg_min(drainage_class_dom, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE drainage_class_dom IS NOT NULL) AS drainage_class_dom,
         arg_min(n_soil_components, (-coalesce(confidence, -1), -coalesce(n_prefixes, -1), clli_query, clli)) FILTER (WHERE n_soil_components IS NOT NULL) AS n_soil_components
  FROM swide WHERE state IS NOT NULL AND rate_center IS NOT NULL
  GROUP BY state, rate_center
)
SELECT r.state, r.rate_center, r.n_clli, g.lat, g.lon, g.geo_level, g.population, s.flood_risk_ord,
       s.drainage_class_dom, w.job_date, w.precip_3d_sum_mm
FROM reps r
LEFT JOIN gaz_table g ON r.state = g.state AND r.rate_center = g.rate_center
LEFT JOIN soil_table s ON r.state = s.state AND r.rate_center = s.rate_center
LEFT JOIN weather w ON r.state = w.state AND r.rate_center = w.rate_center
