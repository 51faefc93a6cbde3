-- Organizations whose name is exactly one of the company titles.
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
)
SELECT uuid, name FROM orgs
WHERE name IN (SELECT json_extract_string(node, '$.title') FROM nodes
               WHERE json_extract_string(node, '$.title') IS NOT NULL)
