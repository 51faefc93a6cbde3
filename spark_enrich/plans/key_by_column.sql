-- Organizations keyed by their exact name.
WITH orgs AS (
  SELECT source_file, line,
         json_extract_string(line, '$.uuid') AS uuid,
         json_extract_string(line, '$.name') AS name,
         json_extract_string(line, '$.country_code') AS country_code
  FROM (SELECT * FROM org_lines WHERE (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT')
)
SELECT name AS key, uuid, name FROM orgs
