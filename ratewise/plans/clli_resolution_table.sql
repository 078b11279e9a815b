-- One resolution row per listed switch code: the row with the smallest
-- searched code, from the voted resolution of all listing rows.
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
)
SELECT clli, clli_query, state, rate_center, rate_center_fd, resolution_method, confidence, n_prefixes
FROM resolved
QUALIFY row_number() OVER (PARTITION BY clli ORDER BY clli_query) = 1
