-- Landing outcome of every successful attempt.
WITH d AS (SELECT DISTINCT * FROM fetch_results),
a AS (SELECT *, strftime(run_ts, '%Y-%m-%d_%H-%M-%S') AS run_id FROM d),
att AS (SELECT * FROM a QUALIFY run_ts = max(run_ts) OVER (PARTITION BY run_id)), ok AS (
  SELECT *, regexp_extract(url, '([^/]*)$', 1) AS file_name FROM att WHERE status_code BETWEEN 200 AND 299
), s AS (
  SELECT *, max(source_order) FILTER (WHERE file_name NOT IN ('', '.', '..'))
              OVER (PARTITION BY run_id, file_name) AS top FROM ok
)
SELECT run_id, source_order, file_name, coalesce(octet_length(body), 0) AS n_bytes,
       sha256(coalesce(body, ''::BLOB)) AS sha256,
       CASE WHEN file_name IN ('', '.', '..') THEN 'invalid_name'
            WHEN source_order = top THEN 'landed' ELSE 'superseded' END AS status
FROM s
