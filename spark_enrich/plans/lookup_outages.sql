-- Runs of failed fetches at most six hours apart, with successes during them and URLs not answered since.
WITH fetches AS (
  SELECT url, status, fetched_at FROM detail_responses UNION ALL SELECT url, status, fetched_at FROM fund_responses
), failed AS (
  SELECT *, CASE WHEN fetched_at - lag(fetched_at) OVER (ORDER BY fetched_at) <= INTERVAL 6 HOUR THEN 0 ELSE 1 END AS begins
  FROM fetches WHERE status >= 500
), numbered AS (
  SELECT *, sum(begins) OVER (ORDER BY fetched_at) AS outage FROM failed
), spells AS (
  SELECT outage, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_failed, count(DISTINCT url) AS n_urls FROM numbered GROUP BY outage
), urls AS (
  SELECT outage, url, max(fetched_at) AS last_failed FROM numbered GROUP BY outage, url
)
SELECT started_at, ended_at, n_failed, n_urls,
       (SELECT count(*) FROM fetches f WHERE f.status = 200 AND f.fetched_at BETWEEN s.started_at AND s.ended_at) AS n_ok,
       (SELECT count(*) FROM urls u WHERE u.outage = s.outage
          AND NOT EXISTS (SELECT 1 FROM fetches f WHERE f.url = u.url AND f.status = 200 AND f.fetched_at > u.last_failed)) AS n_open
FROM spells s
