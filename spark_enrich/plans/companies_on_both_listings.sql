-- Company ids present on both a portfolio page and a divestments page.
WITH pages AS (
  SELECT page_id, listing, fetched_at,
         CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body, '$.result.data.allSanityCompanyPage.nodes') END) = 'ARRAY'
              THEN json_extract(body, '$.result.data.allSanityCompanyPage.nodes') ELSE '[]' END AS nodes
  FROM company_pages
), nodes AS (
  SELECT p.page_id, p.listing, p.fetched_at, CAST(n.key AS INTEGER) AS pos, n.value AS node
  FROM pages p, json_each(p.nodes) n
)
SELECT company_id, count(*) FILTER (WHERE listing = 'portfolio') AS n_portfolio,
       count(*) FILTER (WHERE listing = 'divestments') AS n_divestments
FROM (SELECT listing, json_extract_string(node, '$._id') AS company_id FROM nodes)
WHERE company_id IS NOT NULL
GROUP BY company_id
HAVING n_portfolio > 0 AND n_divestments > 0
