-- Every fund link of every company node with positions.
WITH pages AS (
  SELECT page_id, listing, fetched_at,
         CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body, '$.result.data.allSanityCompanyPage.nodes') END) = 'ARRAY'
              THEN json_extract(body, '$.result.data.allSanityCompanyPage.nodes') ELSE '[]' END AS nodes
  FROM company_pages
), nodes AS (
  SELECT p.page_id, p.listing, p.fetched_at, CAST(n.key AS INTEGER) AS pos, n.value AS node
  FROM pages p, json_each(p.nodes) n
)
SELECT page_id, pos, CAST(f.key AS INTEGER) AS link_pos,
       json_extract_string(node, '$._id') AS company_id,
       json_extract_string(f.value, '$.path') AS path,
       json_extract_string(f.value, '$.title') AS title
FROM nodes, json_each(CASE WHEN json_type(node, '$.fund') = 'ARRAY' THEN json_extract(node, '$.fund') ELSE '[]' END) f
