-- Funding history of every organization that shares its name with a company.
WITH pages AS (
  SELECT page_id, listing, fetched_at,
         CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body, '$.result.data.allSanityCompanyPage.nodes') END) = 'ARRAY'
              THEN json_extract(body, '$.result.data.allSanityCompanyPage.nodes') ELSE '[]' END AS nodes
  FROM company_pages
), nodes AS (
  SELECT p.page_id, p.listing, p.fetched_at, CAST(n.key AS INTEGER) AS pos, n.value AS node, json_extract_string(n.value, '$._id') AS company_id
  FROM pages p, json_each(p.nodes) n
), orgs AS (
  SELECT DISTINCT json_extract_string(line, '$.uuid') AS org_uuid, lower(json_extract_string(line, '$.name')) AS name_key
  FROM (SELECT CASE WHEN json_valid(line) THEN line END AS line FROM org_lines) WHERE json_type(line) = 'OBJECT' AND json_extract_string(line, '$.uuid') IS NOT NULL
), rounds AS (
  SELECT DISTINCT json_extract_string(line, '$.uuid') AS uuid, json_extract_string(line, '$.org_uuid') AS org_uuid,
         json_extract_string(line, '$.announced_on') AS announced_on, json_extract_string(line, '$.investment_type') AS investment_type,
         json_extract_string(line, '$.investor_count') AS investor_count
  FROM (SELECT CASE WHEN json_valid(line) THEN line END AS line FROM funding_lines) WHERE json_type(line) = 'OBJECT'
), wanted AS (
  SELECT DISTINCT org_uuid FROM orgs WHERE name_key IN (SELECT lower(json_extract_string(node, '$.title')) FROM nodes)
)
SELECT w.org_uuid, count(r.org_uuid) AS n_rounds, min(r.announced_on) AS first_announced_on, max(r.announced_on) AS last_announced_on,
       coalesce(list_sort(list(DISTINCT r.investment_type) FILTER (WHERE r.investment_type IS NOT NULL)), []) AS investment_types
FROM wanted w LEFT JOIN rounds r USING (org_uuid)
GROUP BY w.org_uuid
