-- One row per candidate locality in each (clli_query, clli) voting pool.
WITH s AS (
  SELECT clli_query, clli,
         regexp_replace(state, '^[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+|[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+$', '', 'g') AS st,
         regexp_replace(rate_center, '^[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+|[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+$', '', 'g') AS rc,
         CASE WHEN length(clli) >= 6 THEN upper(substr(clli, 5, 2)) END AS code_state
  FROM prefix_rows WHERE clli IS NOT NULL
), v AS (
  SELECT *, coalesce(upper(st) = code_state, false) AS ins FROM s
  WHERE rc IS NOT NULL AND upper(rc) NOT IN ('XXXXXXXXXX', '', 'N/A', 'NA')
), p AS (
  SELECT *, bool_or(ins) OVER (PARTITION BY clli_query, clli) AS has_in FROM v
), cand AS (
  SELECT clli_query, clli, rc AS rate_center, any_value(has_in) AS in_state, count(*) AS votes
  FROM p WHERE ins = has_in GROUP BY clli_query, clli, rc
)
SELECT clli_query, clli, rate_center, votes,
       sum(votes) OVER w AS pool_size,
       votes / sum(votes) OVER w AS share,
       in_state,
       CAST(rank() OVER (PARTITION BY clli_query, clli ORDER BY votes DESC) AS INT) AS rank
FROM cand WINDOW w AS (PARTITION BY clli_query, clli)
