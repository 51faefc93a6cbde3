-- Lower-cased names held by at least 1% of the named organizations, with exact counts.
WITH orgs AS (
  SELECT source_file, line,
         json_extract_string(line, '$.uuid') AS uuid,
         json_extract_string(line, '$.name') AS name,
         json_extract_string(line, '$.country_code') AS country_code
  FROM (SELECT * FROM org_lines WHERE (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT')
),
keys AS (SELECT lower(name) AS name_key FROM orgs WHERE name IS NOT NULL)
SELECT name_key, count(*) AS approx_lines
FROM keys GROUP BY name_key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM keys)
