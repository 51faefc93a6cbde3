-- Companies entered, exited and held by every fund at the end of each year.
WITH pages AS (
  SELECT page_id, listing, fetched_at,
         CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body, '$.result.data.allSanityCompanyPage.nodes') END) = 'ARRAY'
              THEN json_extract(body, '$.result.data.allSanityCompanyPage.nodes') ELSE '[]' END AS nodes
  FROM company_pages
), nodes AS (
  SELECT p.page_id, p.listing, p.fetched_at, CAST(n.key AS INTEGER) AS pos, n.value AS node, json_extract_string(n.value, '$._id') AS company_id
  FROM pages p, json_each(p.nodes) n
), latest AS (
  SELECT company_id, arg_max(node, (fetched_at, page_id, pos)) AS node FROM nodes WHERE company_id IS NOT NULL GROUP BY company_id
), held AS (
  SELECT DISTINCT l.company_id, json_extract_string(f.value, '$.title') AS fund_title,
         try_cast(regexp_extract(json_extract_string(l.node, '$.entryDate'), '^([0-9]{4})', 1) AS INTEGER) AS entered,
         try_cast(regexp_extract(json_extract_string(l.node, '$.exitDate'), '^([0-9]{4})', 1) AS INTEGER) AS exited
  FROM latest l, json_each(CASE WHEN json_type(l.node, '$.fund') = 'ARRAY' THEN json_extract(l.node, '$.fund') ELSE '[]' END) f
), kept AS (
  SELECT * FROM held WHERE fund_title IS NOT NULL AND entered IS NOT NULL AND (exited IS NULL OR exited >= entered)
), years AS (
  SELECT fund_title, unnest(range(min(entered), (SELECT year(max(fetched_at)) FROM company_pages) + 1)) AS year FROM kept GROUP BY fund_title
)
SELECT y.fund_title, y.year, count(*) FILTER (WHERE k.entered = y.year) AS n_entered, count(*) FILTER (WHERE k.exited = y.year) AS n_exited,
       count(*) FILTER (WHERE k.entered <= y.year AND (k.exited IS NULL OR k.exited > y.year)) AS n_held
FROM years y JOIN kept k USING (fund_title)
GROUP BY y.fund_title, y.year
