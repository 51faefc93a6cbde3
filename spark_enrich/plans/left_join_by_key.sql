-- Funding rounds left-joined to organizations on the exact organization id.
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
SELECT r.uuid AS round_uuid, r.org_uuid, r.org_name, o.name AS org_name_side, o.country_code
FROM rounds r LEFT JOIN orgs o ON r.org_uuid = o.uuid
