-- Lower-cased names held by at least two distinct organization uuids.
WITH orgs AS (
  SELECT source_file, line,
         json_extract_string(line, '$.uuid') AS uuid,
         json_extract_string(line, '$.name') AS name,
         json_extract_string(line, '$.country_code') AS country_code
  FROM (SELECT * FROM org_lines WHERE (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT')
)
SELECT lower(name) AS name_key, count(DISTINCT uuid) AS n_uuids, count(*) AS n_lines
FROM orgs WHERE name IS NOT NULL
GROUP BY lower(name)
HAVING count(DISTINCT uuid) >= 2
