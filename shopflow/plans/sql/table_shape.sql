-- Row and column count of every input table.
SELECT 'fact_sales' AS table_name, count(*) AS n_rows, 15 AS n_columns FROM fact_sales
UNION ALL SELECT 'fact_returns', count(*), 12 FROM fact_returns
UNION ALL SELECT 'dim_customer', count(*), 8 FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), 11 FROM dim_product
UNION ALL SELECT 'dim_store', count(*), 8 FROM dim_store
UNION ALL SELECT 'dim_date', count(*), 11 FROM dim_date
UNION ALL SELECT 'fetch_results', count(*), 7 FROM fetch_results
