-- Links per fund path, linking companies, and whether the path's fund page resolves.
WITH pages AS (
  SELECT page_id, listing, fetched_at,
         CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body, '$.result.data.allSanityCompanyPage.nodes') END) = 'ARRAY'
              THEN json_extract(body, '$.result.data.allSanityCompanyPage.nodes') ELSE '[]' END AS nodes
  FROM company_pages
), nodes AS (
  SELECT p.page_id, p.listing, p.fetched_at, CAST(n.key AS INTEGER) AS pos, n.value AS node
  FROM pages p, json_each(p.nodes) n
),
links AS (
  SELECT json_extract_string(node, '$._id') AS company_id, json_extract_string(f.value, '$.path') AS path
  FROM nodes, json_each(CASE WHEN json_type(node, '$.fund') = 'ARRAY' THEN json_extract(node, '$.fund') ELSE '[]' END) f
), chosen AS (
  SELECT url, arg_max(body, (fetched_at, fetch_id)) AS body
  FROM fund_responses WHERE status = 200 GROUP BY url
), resolved AS (
  SELECT url FROM chosen
  WHERE (CASE WHEN json_valid(body) THEN json_type(body, '$.result.data.sanityFund') END) = 'OBJECT'
)
SELECT path, count(*) AS n_links, count(DISTINCT company_id) AS n_companies,
       bool_or(r.url IS NOT NULL) AS resolved
FROM links l LEFT JOIN resolved r ON r.url = 'https://portal.example/page-data' || l.path || 'page-data.json'
WHERE path IS NOT NULL AND path <> ''
GROUP BY path
