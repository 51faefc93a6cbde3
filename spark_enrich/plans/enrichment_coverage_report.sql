-- Per listing: companies, matched to an organization, with a detail page, links and resolved links.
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
org_keys AS (SELECT DISTINCT lower(name) AS k FROM orgs WHERE name IS NOT NULL),
chosen_detail AS (
  SELECT url, arg_max(body, (fetched_at, fetch_id)) AS body FROM detail_responses WHERE status = 200 GROUP BY url
), detail_ok AS (
  SELECT url FROM chosen_detail
  WHERE (CASE WHEN json_valid(body) THEN json_type(body, '$.result.data.sanityCompanyPage') END) = 'OBJECT'
), chosen_fund AS (
  SELECT url, arg_max(body, (fetched_at, fetch_id)) AS body FROM fund_responses WHERE status = 200 GROUP BY url
), fund_ok AS (
  SELECT url FROM chosen_fund
  WHERE (CASE WHEN json_valid(body) THEN json_type(body, '$.result.data.sanityFund') END) = 'OBJECT'
), per_node AS (
  SELECT listing,
         lower(json_extract_string(node, '$.title')) IN (SELECT k FROM org_keys) AS matched,
         ('https://portal.example/page-data' || json_extract_string(node, '$.path') || 'page-data.json')
            IN (SELECT url FROM detail_ok) AS has_details,
         CASE WHEN json_type(node, '$.fund') = 'ARRAY' THEN json_array_length(node, '$.fund') ELSE 0 END AS n_links,
         node
  FROM nodes
), links AS (
  SELECT listing, json_extract_string(f.value, '$.path') AS path
  FROM nodes, json_each(CASE WHEN json_type(node, '$.fund') = 'ARRAY' THEN json_extract(node, '$.fund') ELSE '[]' END) f
), resolved AS (
  SELECT listing, count(*) AS n_links_resolved FROM links
  WHERE ('https://portal.example/page-data' || path || 'page-data.json') IN (SELECT url FROM fund_ok)
  GROUP BY listing
)
SELECT p.listing, count(*) AS n_companies,
       count(*) FILTER (WHERE coalesce(matched, false)) AS n_matched,
       count(*) FILTER (WHERE coalesce(has_details, false)) AS n_details,
       sum(n_links)::BIGINT AS n_links,
       coalesce(any_value(r.n_links_resolved), 0)::BIGINT AS n_links_resolved
FROM per_node p LEFT JOIN resolved r ON p.listing = r.listing
GROUP BY p.listing
