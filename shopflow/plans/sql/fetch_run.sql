-- Landing status of every counted attempt with its run's success and failure counts.
WITH d AS (SELECT DISTINCT * FROM fetch_results),
a AS (SELECT *, strftime(run_ts, '%Y-%m-%d_%H-%M-%S') AS run_id FROM d),
att AS (SELECT * FROM a QUALIFY run_ts = max(run_ts) OVER (PARTITION BY run_id)), f AS (
  SELECT *, regexp_extract(url, '([^/]*)$', 1) AS file_name,
         coalesce(status_code BETWEEN 200 AND 299, false) AS ok FROM att
), s AS (
  SELECT *, max(source_order) FILTER (WHERE ok AND file_name NOT IN ('', '.', '..'))
              OVER (PARTITION BY run_id, file_name) AS top,
         count(*) FILTER (WHERE ok) OVER (PARTITION BY run_id) AS successful,
         count(*) FILTER (WHERE NOT ok) OVER (PARTITION BY run_id) AS failed
  FROM f
)
SELECT run_id, source_order, url, file_name,
       CASE WHEN NOT ok THEN 'failed' WHEN file_name IN ('', '.', '..') THEN 'invalid_name'
            WHEN source_order = top THEN 'landed' ELSE 'superseded' END AS status,
       CASE WHEN ok THEN coalesce(octet_length(body), 0) END AS n_bytes,
       CASE WHEN ok THEN sha256(coalesce(body, ''::BLOB)) END AS sha256,
       successful, failed
FROM s
