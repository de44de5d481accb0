-- Counted attempts of every run with their run id.
WITH d AS (SELECT DISTINCT * FROM fetch_results),
a AS (SELECT *, strftime(run_ts, '%Y-%m-%d_%H-%M-%S') AS run_id FROM d),
att AS (SELECT * FROM a QUALIFY run_ts = max(run_ts) OVER (PARTITION BY run_id))
SELECT run_id, run_ts, source_order, url, status_code, body, transport_error, elapsed_ms FROM att
