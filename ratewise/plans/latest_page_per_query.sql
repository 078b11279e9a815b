-- Page to use per searched code (latest usable fetch) with attempt counts.
SELECT upper(regexp_replace(clli_query, '^[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+|[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]+$', '', 'g')) AS clli_query,
       arg_max(page_id, {'f': fetched_at, 'p': page_id}) FILTER (WHERE http_status = 200 AND html IS NOT NULL) AS page_id,
       count(*) AS attempts,
       count(*) FILTER (WHERE NOT (http_status = 200 AND html IS NOT NULL)) AS failed
FROM result_pages
GROUP BY 1
