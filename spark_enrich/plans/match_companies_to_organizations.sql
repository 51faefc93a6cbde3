-- Every company with each organization of the same lower-cased name, or one row with nulls.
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
SELECT c.is_divestment, c.company_id, c.title, o.uuid AS org_uuid, o.name AS org_name
FROM (SELECT CASE WHEN listing = 'divestments' THEN 'true' ELSE 'false' END AS is_divestment,
             json_extract_string(node, '$._id') AS company_id,
             json_extract_string(node, '$.title') AS title
      FROM nodes) c
LEFT JOIN orgs o ON lower(c.title) = lower(o.name)
