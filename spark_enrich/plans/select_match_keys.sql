-- The lower-cased title of every company node.
WITH pages AS (
  SELECT page_id, listing, fetched_at,
         CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body, '$.result.data.allSanityCompanyPage.nodes') END) = 'ARRAY'
              THEN json_extract(body, '$.result.data.allSanityCompanyPage.nodes') ELSE '[]' END AS nodes
  FROM company_pages
), nodes AS (
  SELECT p.page_id, p.listing, p.fetched_at, CAST(n.key AS INTEGER) AS pos, n.value AS node
  FROM pages p, json_each(p.nodes) n
)
SELECT lower(json_extract_string(node, '$.title')) AS match_key FROM nodes
