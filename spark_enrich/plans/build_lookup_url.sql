-- Detail URL of every company node; null for a null or empty path.
WITH pages AS (
  SELECT page_id, listing, fetched_at,
         CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body, '$.result.data.allSanityCompanyPage.nodes') END) = 'ARRAY'
              THEN json_extract(body, '$.result.data.allSanityCompanyPage.nodes') ELSE '[]' END AS nodes
  FROM company_pages
), nodes AS (
  SELECT p.page_id, p.listing, p.fetched_at, CAST(n.key AS INTEGER) AS pos, n.value AS node
  FROM pages p, json_each(p.nodes) n
)
SELECT page_id, pos, path,
       CASE WHEN path <> '' THEN 'https://portal.example/page-data' || path || 'page-data.json' END AS url
FROM (SELECT page_id, pos, json_extract_string(node, '$.path') AS path FROM nodes)
