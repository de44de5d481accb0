-- Every counted attempt routed to 'ok' (body kept) or 'failed' (no body).
WITH d AS (SELECT DISTINCT * FROM fetch_results),
a AS (SELECT *, strftime(run_ts, '%Y-%m-%d_%H-%M-%S') AS run_id FROM d),
att AS (SELECT * FROM a QUALIFY run_ts = max(run_ts) OVER (PARTITION BY run_id))
SELECT run_id, source_order, url, status_code,
       CASE WHEN status_code BETWEEN 200 AND 299 THEN 'ok' ELSE 'failed' END AS route,
       CASE WHEN status_code BETWEEN 200 AND 299 THEN body END AS body
FROM att
