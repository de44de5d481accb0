-- Attempts, failures and nearest-rank response time percentiles per host.
WITH d AS (SELECT DISTINCT * FROM fetch_results),
h AS (
  SELECT lower(split_part(split_part(url, '://', 2), '/', 1)) AS host, status_code, elapsed_ms,
         cume_dist() OVER (PARTITION BY lower(split_part(split_part(url, '://', 2), '/', 1)) ORDER BY elapsed_ms) AS cd
  FROM d
)
SELECT host, count(*) AS attempts,
       count(*) FILTER (WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 299) AS failures,
       count(*) FILTER (WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 299) / count(*) AS failure_rate,
       CAST(min(elapsed_ms) FILTER (WHERE cd >= 0.5) AS INTEGER) AS p50_ms,
       CAST(min(elapsed_ms) FILTER (WHERE cd >= 0.95) AS INTEGER) AS p95_ms
FROM h GROUP BY 1
