-- Exact repeats and multi-version keys per raw table.
SELECT 'fact_sales' AS table_name, (SELECT count(*) FROM fact_sales) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_sales)) AS distinct_rows,
       (SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_sales)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, line_no FROM fact_sales)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT order_id, line_no FROM (SELECT DISTINCT * FROM fact_sales) GROUP BY 1, 2 HAVING count(*) > 1)) AS keys_with_versions
UNION ALL
SELECT 'fact_returns', (SELECT count(*) FROM fact_returns),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_returns)),
       (SELECT count(*) FROM fact_returns) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_returns)),
       (SELECT count(DISTINCT return_id) FROM fact_returns),
       (SELECT count(*) FROM (SELECT return_id FROM (SELECT DISTINCT * FROM fact_returns) GROUP BY 1 HAVING count(*) > 1))
UNION ALL
SELECT 'dim_customer', (SELECT count(*) FROM dim_customer),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_customer)),
       (SELECT count(*) FROM dim_customer) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_customer)),
       (SELECT count(DISTINCT customer_id) FROM dim_customer),
       (SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM dim_customer) GROUP BY 1 HAVING count(*) > 1))
UNION ALL
SELECT 'fetch_results', (SELECT count(*) FROM fetch_results),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM fetch_results)),
       (SELECT count(*) FROM fetch_results) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fetch_results)),
       (SELECT count(*) FROM (SELECT DISTINCT run_ts, source_order FROM fetch_results)),
       (SELECT count(*) FROM (SELECT run_ts, source_order FROM (SELECT DISTINCT * FROM fetch_results) GROUP BY 1, 2 HAVING count(*) > 1))
