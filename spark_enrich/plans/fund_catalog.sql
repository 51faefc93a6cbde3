-- Fund records of the chosen successful response of every fund URL.
WITH chosen AS (
  SELECT url, arg_max(body, (fetched_at, fetch_id)) AS body
  FROM fund_responses WHERE status = 200 GROUP BY url
), recs AS (
  SELECT url, json_extract(body, '$.result.data.sanityFund') AS r
  FROM chosen WHERE (CASE WHEN json_valid(body) THEN json_type(body, '$.result.data.sanityFund') END) = 'OBJECT'
)
SELECT url, json_extract_string(r, '$.path') AS path, json_extract_string(r, '$.title') AS title,
       json_extract_string(r, '$.currency') AS currency, json_extract_string(r, '$.launchDate') AS launch_date,
       json_extract_string(r, '$.size') AS size, json_extract_string(r, '$.status') AS status,
       json_extract_string(r, '$.email') AS email
FROM recs
