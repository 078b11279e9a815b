-- Percent of each race and ethnicity count in the geography's race total,
-- 2 decimals, for geographies with a race_total row.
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
), w AS (
  SELECT tier, year, geoid,
         max(estimate) FILTER (WHERE measure = 'race_total') AS total,
         max(estimate) FILTER (WHERE measure = 'race_white_nh') AS white,
         max(estimate) FILTER (WHERE measure = 'race_black_nh') AS black,
         max(estimate) FILTER (WHERE measure = 'race_asian_nh') AS asian,
         max(estimate) FILTER (WHERE measure = 'race_hispanic') AS hispanic
  FROM clean GROUP BY tier, year, geoid
  HAVING count(*) FILTER (WHERE measure = 'race_total') > 0
)
SELECT tier, year, geoid,
       CASE WHEN total > 0 AND white IS NOT NULL THEN round_even(white / total * 100 * 100, 0) / 100 END AS pct_white_nh,
       CASE WHEN total > 0 AND black IS NOT NULL THEN round_even(black / total * 100 * 100, 0) / 100 END AS pct_black_nh,
       CASE WHEN total > 0 AND asian IS NOT NULL THEN round_even(asian / total * 100 * 100, 0) / 100 END AS pct_asian_nh,
       CASE WHEN total > 0 AND hispanic IS NOT NULL THEN round_even(hispanic / total * 100 * 100, 0) / 100 END AS pct_hispanic
FROM w
