-- Board members of the chosen detail page of every URL.
WITH chosen AS (
  SELECT url, arg_max(body, (fetched_at, fetch_id)) AS body
  FROM detail_responses WHERE status = 200 GROUP BY url
), pages AS (
  SELECT url, json_extract(body, '$.result.data.sanityCompanyPage') AS page
  FROM chosen WHERE (CASE WHEN json_valid(body) THEN json_type(body, '$.result.data.sanityCompanyPage') END) = 'OBJECT'
)
SELECT url, CAST(m.key AS INTEGER) AS member_pos,
       json_extract_string(m.value, '$.title') AS role,
       coalesce(json_extract_string(m.value, '$.name'), json_extract_string(m.value, '$.person.title')) AS name
FROM pages, json_each(CASE WHEN json_type(page, '$.board') = 'ARRAY' THEN json_extract(page, '$.board') ELSE '[]' END) m
