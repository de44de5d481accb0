-- NULL and dangling references from the facts.
SELECT 'fact_sales' AS fact_table, 'customer_id' AS key_name, count(*) AS n_rows,
       count(*) FILTER (WHERE f.customer_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.customer_id IS NOT NULL AND f.customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT f.customer_id) FILTER (WHERE f.customer_id IS NOT NULL AND f.customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)) AS unmatched_keys
FROM (SELECT DISTINCT * FROM fact_sales) f
UNION ALL
SELECT 'fact_sales' AS fact_table, 'product_id' AS key_name, count(*) AS n_rows,
       count(*) FILTER (WHERE f.product_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.product_id IS NOT NULL AND f.product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT f.product_id) FILTER (WHERE f.product_id IS NOT NULL AND f.product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)) AS unmatched_keys
FROM (SELECT DISTINCT * FROM fact_sales) f
UNION ALL
SELECT 'fact_sales' AS fact_table, 'store_id' AS key_name, count(*) AS n_rows,
       count(*) FILTER (WHERE f.store_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.store_id IS NOT NULL AND f.store_id NOT IN (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT f.store_id) FILTER (WHERE f.store_id IS NOT NULL AND f.store_id NOT IN (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL)) AS unmatched_keys
FROM (SELECT DISTINCT * FROM fact_sales) f
UNION ALL
SELECT 'fact_sales' AS fact_table, 'date_key' AS key_name, count(*) AS n_rows,
       count(*) FILTER (WHERE f.date_key IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.date_key IS NOT NULL AND f.date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT f.date_key) FILTER (WHERE f.date_key IS NOT NULL AND f.date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) AS unmatched_keys
FROM (SELECT DISTINCT * FROM fact_sales) f
UNION ALL
SELECT 'fact_returns' AS fact_table, 'customer_id' AS key_name, count(*) AS n_rows,
       count(*) FILTER (WHERE f.customer_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.customer_id IS NOT NULL AND f.customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT f.customer_id) FILTER (WHERE f.customer_id IS NOT NULL AND f.customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)) AS unmatched_keys
FROM (SELECT DISTINCT * FROM fact_returns) f
UNION ALL
SELECT 'fact_returns' AS fact_table, 'product_id' AS key_name, count(*) AS n_rows,
       count(*) FILTER (WHERE f.product_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.product_id IS NOT NULL AND f.product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT f.product_id) FILTER (WHERE f.product_id IS NOT NULL AND f.product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)) AS unmatched_keys
FROM (SELECT DISTINCT * FROM fact_returns) f
UNION ALL
SELECT 'fact_returns' AS fact_table, 'store_id' AS key_name, count(*) AS n_rows,
       count(*) FILTER (WHERE f.store_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.store_id IS NOT NULL AND f.store_id NOT IN (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT f.store_id) FILTER (WHERE f.store_id IS NOT NULL AND f.store_id NOT IN (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL)) AS unmatched_keys
FROM (SELECT DISTINCT * FROM fact_returns) f
UNION ALL
SELECT 'fact_returns' AS fact_table, 'date_key' AS key_name, count(*) AS n_rows,
       count(*) FILTER (WHERE f.date_key IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.date_key IS NOT NULL AND f.date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT f.date_key) FILTER (WHERE f.date_key IS NOT NULL AND f.date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) AS unmatched_keys
FROM (SELECT DISTINCT * FROM fact_returns) f
UNION ALL
SELECT 'fact_returns', 'order_id,line_no', count(*),
       count(*) FILTER (WHERE f.order_id IS NULL OR f.line_no IS NULL),
       count(*) FILTER (WHERE f.order_id IS NOT NULL AND f.line_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_sales s WHERE s.order_id = f.order_id AND s.line_no = f.line_no)),
       count(DISTINCT (f.order_id, f.line_no)) FILTER (WHERE f.order_id IS NOT NULL AND f.line_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_sales s WHERE s.order_id = f.order_id AND s.line_no = f.line_no))
FROM (SELECT DISTINCT * FROM fact_returns) f
