-- Needed lookup URLs without a usable response, with the first reason that applies.
WITH pages AS (
  SELECT page_id, listing, fetched_at,
         CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body, '$.result.data.allSanityCompanyPage.nodes') END) = 'ARRAY'
              THEN json_extract(body, '$.result.data.allSanityCompanyPage.nodes') ELSE '[]' END AS nodes
  FROM company_pages
), nodes AS (
  SELECT p.page_id, p.listing, p.fetched_at, CAST(n.key AS INTEGER) AS pos, n.value AS node
  FROM pages p, json_each(p.nodes) n
),
needed AS (
  SELECT 'detail' AS kind, json_extract_string(node, '$.path') AS path FROM nodes
  UNION ALL
  SELECT 'fund', json_extract_string(f.value, '$.path')
  FROM nodes, json_each(CASE WHEN json_type(node, '$.fund') = 'ARRAY' THEN json_extract(node, '$.fund') ELSE '[]' END) f
), urls AS (
  SELECT kind, 'https://portal.example/page-data' || path || 'page-data.json' AS url, count(*) AS n_needed
  FROM needed WHERE path IS NOT NULL AND path <> '' GROUP BY ALL
), resp AS (
  SELECT 'detail' AS kind, url, status, fetched_at, fetch_id, body, '$.result.data.sanityCompanyPage' AS payload FROM detail_responses
  UNION ALL
  SELECT 'fund', url, status, fetched_at, fetch_id, body, '$.result.data.sanityFund' FROM fund_responses
), state AS (
  SELECT kind, url, count(*) AS n_rows,
         arg_max(body, (fetched_at, fetch_id)) FILTER (WHERE status = 200) AS ok_body,
         any_value(payload) AS payload
  FROM resp GROUP BY kind, url
), judged AS (
  SELECT u.kind, u.url, u.n_needed,
         CASE WHEN s.url IS NULL THEN 'no_response'
              WHEN s.ok_body IS NULL THEN 'http_error'
              WHEN NOT json_valid(s.ok_body) THEN 'unparsable'
              WHEN json_type(s.ok_body) <> 'OBJECT' THEN 'unparsable'
              WHEN coalesce(json_type(s.ok_body, s.payload), 'NULL') = 'NULL' THEN 'null_payload'
         END AS reason
  FROM urls u LEFT JOIN state s ON u.kind = s.kind AND u.url = s.url
)
SELECT kind, url, reason, n_needed FROM judged WHERE reason IS NOT NULL
