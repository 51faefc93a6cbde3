-- Per fetched URL: number of fetches, latest successful fetch id, status of the latest fetch.
WITH r AS (
  SELECT 'detail' AS kind, * FROM detail_responses
  UNION ALL
  SELECT 'fund' AS kind, * FROM fund_responses
)
SELECT kind, url, count(*) AS n_fetches,
       arg_max(fetch_id, (fetched_at, fetch_id)) FILTER (WHERE status = 200) AS ok_fetch_id,
       arg_max(status, (fetched_at, fetch_id)) AS last_status
FROM r GROUP BY kind, url
