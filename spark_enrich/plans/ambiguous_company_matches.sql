-- Companies whose title matches organizations of two or more distinct uuids.
WITH pages AS (
  SELECT page_id, listing, fetched_at,
         CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body, '$.result.data.allSanityCompanyPage.nodes') END) = 'ARRAY'
              THEN json_extract(body, '$.result.data.allSanityCompanyPage.nodes') ELSE '[]' END AS nodes
  FROM company_pages
), nodes AS (
  SELECT p.page_id, p.listing, p.fetched_at, CAST(n.key AS INTEGER) AS pos, n.value AS node
  FROM pages p, json_each(p.nodes) n
), orgs AS (
  SELECT source_file, line,
         json_extract_string(line, '$.uuid') AS uuid,
         json_extract_string(line, '$.name') AS name,
         json_extract_string(line, '$.country_code') AS country_code
  FROM (SELECT * FROM org_lines WHERE (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT')
),
companies AS (
  SELECT DISTINCT json_extract_string(node, '$._id') AS company_id, json_extract_string(node, '$.title') AS title
  FROM nodes
)
SELECT c.company_id, c.title, count(DISTINCT o.uuid) AS n_orgs, count(*) AS n_org_lines
FROM companies c JOIN orgs o ON lower(c.title) = lower(o.name)
WHERE c.title IS NOT NULL
GROUP BY c.company_id, c.title
HAVING count(DISTINCT o.uuid) >= 2
