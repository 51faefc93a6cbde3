-- Funding rounds without an organization id, or whose id names no organization.
WITH orgs AS (
  SELECT source_file, line,
         json_extract_string(line, '$.uuid') AS uuid,
         json_extract_string(line, '$.name') AS name,
         json_extract_string(line, '$.country_code') AS country_code
  FROM (SELECT * FROM org_lines WHERE (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT')
), rounds AS (
  SELECT json_extract_string(line, '$.uuid') AS uuid,
         json_extract_string(line, '$.org_uuid') AS org_uuid,
         json_extract_string(line, '$.org_name') AS org_name
  FROM (SELECT * FROM funding_lines WHERE (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT')
)
SELECT uuid AS round_uuid, org_uuid, org_name,
       CASE WHEN org_uuid IS NULL THEN 'no_org_uuid' ELSE 'unknown_org' END AS reason
FROM rounds
WHERE org_uuid IS NULL OR org_uuid NOT IN (SELECT uuid FROM orgs WHERE uuid IS NOT NULL)
