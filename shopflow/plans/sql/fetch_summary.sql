-- Successful, failed and total attempts per run.
WITH d AS (SELECT DISTINCT * FROM fetch_results),
a AS (SELECT *, strftime(run_ts, '%Y-%m-%d_%H-%M-%S') AS run_id FROM d),
att AS (SELECT * FROM a QUALIFY run_ts = max(run_ts) OVER (PARTITION BY run_id))
SELECT run_id, count(*) FILTER (WHERE status_code BETWEEN 200 AND 299) AS successful,
       count(*) FILTER (WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 299) AS failed,
       count(*) AS total
FROM att GROUP BY 1
