-- Landed star files against the previous run's file of the same table.
WITH d AS (SELECT DISTINCT * FROM fetch_results),
a AS (SELECT *, strftime(run_ts, '%Y-%m-%d_%H-%M-%S') AS run_id FROM d),
att AS (SELECT * FROM a QUALIFY run_ts = max(run_ts) OVER (PARTITION BY run_id)), ok AS (
  SELECT *, regexp_extract(url, '([^/]*)$', 1) AS file_name FROM att WHERE status_code BETWEEN 200 AND 299
), landed AS (
  SELECT * FROM ok
  WHERE file_name NOT IN ('', '.', '..')
  QUALIFY source_order = max(source_order) OVER (PARTITION BY run_id, file_name)
), star AS (
  SELECT run_id, source_order, body,
         regexp_replace(regexp_extract(file_name, '^([^?#]*)', 1), '\.csv$', '') AS table_name
  FROM landed
), win AS (
  SELECT * FROM star
  WHERE table_name IN ('dim_customer', 'dim_store', 'dim_date', 'dim_product', 'fact_sales', 'fact_returns')
  QUALIFY source_order = max(source_order) OVER (PARTITION BY run_id, table_name)
)
SELECT run_id, table_name, sha256(coalesce(body, ''::BLOB)) AS sha256,
       lag(run_id) OVER w AS previous_run_id,
       coalesce(lag(sha256(coalesce(body, ''::BLOB))) OVER w = sha256(coalesce(body, ''::BLOB)), false) AS unchanged
FROM win WINDOW w AS (PARTITION BY table_name ORDER BY run_id)
