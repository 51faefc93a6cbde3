-- One row per element of the node array of each page, with its position.
WITH pages AS (
  SELECT page_id, listing, fetched_at,
         CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body, '$.result.data.allSanityCompanyPage.nodes') END) = 'ARRAY'
              THEN json_extract(body, '$.result.data.allSanityCompanyPage.nodes') ELSE '[]' END AS nodes
  FROM company_pages
), nodes AS (
  SELECT p.page_id, p.listing, p.fetched_at, CAST(n.key AS INTEGER) AS pos, n.value AS node
  FROM pages p, json_each(p.nodes) n
)
SELECT page_id, pos,
       json_extract_string(node, '$._id') AS company_id,
       json_extract_string(node, '$.title') AS title,
       json_extract_string(node, '$.path') AS path,
       json_extract_string(node, '$.isDivestment') AS is_divestment,
       CAST(CASE WHEN json_type(node, '$.fund') = 'ARRAY' THEN json_array_length(node, '$.fund') END AS INTEGER) AS n_funds
FROM nodes
