-- Localities whose rows disagree on geography or on flood and soil values.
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
), cw AS (
  SELECT r.state, r.rate_center, g.lat, g.lon, g.geoid, p.flood_risk_ord, p.drainage_class_dom, p.wtdepannmin_dom
  FROM resolved r LEFT JOIN geo g ON r.state = g.state AND r.rate_center = g.rate_center
  LEFT JOIN pc p ON r.state = p.state AND r.rate_center = p.rate_center
  WHERE r.state IS NOT NULL AND r.rate_center IS NOT NULL
), d AS (
  SELECT state, rate_center,
         list_filter([CASE WHEN count(DISTINCT lat) > 1 THEN 'lat' END, CASE WHEN count(DISTINCT lon) > 1 THEN 'lon' END,
                      CASE WHEN count(DISTINCT geoid) > 1 THEN 'geoid' END], lambda x: x IS NOT NULL) AS geo_cols,
         list_filter([CASE WHEN count(DISTINCT flood_risk_ord) > 1 THEN 'flood_risk_ord' END,
                      CASE WHEN count(DISTINCT drainage_class_dom) > 1 THEN 'drainage_class_dom' END,
                      CASE WHEN count(DISTINCT wtdepannmin_dom) > 1 THEN 'wtdepannmin_dom' END], lambda x: x IS NOT NULL) AS cov_cols
  FROM cw GROUP BY state, rate_center
)
SELECT 'geo' AS "check", state, rate_center, geo_cols AS columns FROM d WHERE len(geo_cols) > 0
UNION ALL
SELECT 'covariates', state, rate_center, cov_cols FROM d WHERE len(cov_cols) > 0
