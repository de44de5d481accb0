-- Landing file name of every requested URL.
WITH d AS (SELECT DISTINCT * FROM fetch_results),
a AS (SELECT *, strftime(run_ts, '%Y-%m-%d_%H-%M-%S') AS run_id FROM d),
att AS (SELECT * FROM a QUALIFY run_ts = max(run_ts) OVER (PARTITION BY run_id))
SELECT run_id, source_order, url, regexp_extract(url, '([^/]*)$', 1) AS file_name FROM att
