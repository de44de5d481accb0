-- Position, name, Spark type and non-null count of every column of the seven input tables.
SELECT 'fact_sales' AS table_name, 0 AS position, 'order_id' AS column_name, 'bigint' AS data_type, count(order_id) AS non_null_count FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 1 AS position, 'line_no' AS column_name, 'int' AS data_type, count(line_no) AS non_null_count FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 2 AS position, 'customer_id' AS column_name, 'bigint' AS data_type, count(customer_id) AS non_null_count FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 3 AS position, 'product_id' AS column_name, 'bigint' AS data_type, count(product_id) AS non_null_count FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 4 AS position, 'store_id' AS column_name, 'bigint' AS data_type, count(store_id) AS non_null_count FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 5 AS position, 'sale_ts' AS column_name, 'timestamp_ntz' AS data_type, count(sale_ts) AS non_null_count FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 6 AS position, 'date_key' AS column_name, 'int' AS data_type, count(date_key) AS non_null_count FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 7 AS position, 'quantity' AS column_name, 'int' AS data_type, count(quantity) AS non_null_count FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 8 AS position, 'unit_price' AS column_name, 'decimal(10,2)' AS data_type, count(unit_price) AS non_null_count FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 9 AS position, 'discount' AS column_name, 'decimal(4,2)' AS data_type, count(discount) AS non_null_count FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 10 AS position, 'gross_amount' AS column_name, 'decimal(12,2)' AS data_type, count(gross_amount) AS non_null_count FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 11 AS position, 'net_amount' AS column_name, 'decimal(14,4)' AS data_type, count(net_amount) AS non_null_count FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 12 AS position, 'channel' AS column_name, 'string' AS data_type, count(channel) AS non_null_count FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 13 AS position, 'promo_code' AS column_name, 'string' AS data_type, count(promo_code) AS non_null_count FROM fact_sales
UNION ALL
SELECT 'fact_sales' AS table_name, 14 AS position, 'loaded_at' AS column_name, 'timestamp_ntz' AS data_type, count(loaded_at) AS non_null_count FROM fact_sales
UNION ALL
SELECT 'fact_returns' AS table_name, 0 AS position, 'return_id' AS column_name, 'bigint' AS data_type, count(return_id) AS non_null_count FROM fact_returns
UNION ALL
SELECT 'fact_returns' AS table_name, 1 AS position, 'order_id' AS column_name, 'bigint' AS data_type, count(order_id) AS non_null_count FROM fact_returns
UNION ALL
SELECT 'fact_returns' AS table_name, 2 AS position, 'line_no' AS column_name, 'int' AS data_type, count(line_no) AS non_null_count FROM fact_returns
UNION ALL
SELECT 'fact_returns' AS table_name, 3 AS position, 'customer_id' AS column_name, 'bigint' AS data_type, count(customer_id) AS non_null_count FROM fact_returns
UNION ALL
SELECT 'fact_returns' AS table_name, 4 AS position, 'product_id' AS column_name, 'bigint' AS data_type, count(product_id) AS non_null_count FROM fact_returns
UNION ALL
SELECT 'fact_returns' AS table_name, 5 AS position, 'store_id' AS column_name, 'bigint' AS data_type, count(store_id) AS non_null_count FROM fact_returns
UNION ALL
SELECT 'fact_returns' AS table_name, 6 AS position, 'return_ts' AS column_name, 'timestamp_ntz' AS data_type, count(return_ts) AS non_null_count FROM fact_returns
UNION ALL
SELECT 'fact_returns' AS table_name, 7 AS position, 'date_key' AS column_name, 'int' AS data_type, count(date_key) AS non_null_count FROM fact_returns
UNION ALL
SELECT 'fact_returns' AS table_name, 8 AS position, 'returned_quantity' AS column_name, 'int' AS data_type, count(returned_quantity) AS non_null_count FROM fact_returns
UNION ALL
SELECT 'fact_returns' AS table_name, 9 AS position, 'refund_amount' AS column_name, 'decimal(14,4)' AS data_type, count(refund_amount) AS non_null_count FROM fact_returns
UNION ALL
SELECT 'fact_returns' AS table_name, 10 AS position, 'reason' AS column_name, 'string' AS data_type, count(reason) AS non_null_count FROM fact_returns
UNION ALL
SELECT 'fact_returns' AS table_name, 11 AS position, 'loaded_at' AS column_name, 'timestamp_ntz' AS data_type, count(loaded_at) AS non_null_count FROM fact_returns
UNION ALL
SELECT 'dim_customer' AS table_name, 0 AS position, 'customer_id' AS column_name, 'bigint' AS data_type, count(customer_id) AS non_null_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 1 AS position, 'customer_name' AS column_name, 'string' AS data_type, count(customer_name) AS non_null_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 2 AS position, 'email' AS column_name, 'string' AS data_type, count(email) AS non_null_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 3 AS position, 'segment' AS column_name, 'string' AS data_type, count(segment) AS non_null_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 4 AS position, 'country' AS column_name, 'string' AS data_type, count(country) AS non_null_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 5 AS position, 'city' AS column_name, 'string' AS data_type, count(city) AS non_null_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 6 AS position, 'signup_date' AS column_name, 'date' AS data_type, count(signup_date) AS non_null_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 7 AS position, 'updated_at' AS column_name, 'timestamp_ntz' AS data_type, count(updated_at) AS non_null_count FROM dim_customer
UNION ALL
SELECT 'dim_product' AS table_name, 0 AS position, 'product_id' AS column_name, 'bigint' AS data_type, count(product_id) AS non_null_count FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 1 AS position, 'sku' AS column_name, 'string' AS data_type, count(sku) AS non_null_count FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 2 AS position, 'product_name' AS column_name, 'string' AS data_type, count(product_name) AS non_null_count FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 3 AS position, 'brand' AS column_name, 'string' AS data_type, count(brand) AS non_null_count FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 4 AS position, 'category' AS column_name, 'string' AS data_type, count(category) AS non_null_count FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 5 AS position, 'subcategory' AS column_name, 'string' AS data_type, count(subcategory) AS non_null_count FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 6 AS position, 'unit_cost' AS column_name, 'decimal(10,2)' AS data_type, count(unit_cost) AS non_null_count FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 7 AS position, 'list_price' AS column_name, 'decimal(10,2)' AS data_type, count(list_price) AS non_null_count FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 8 AS position, 'description' AS column_name, 'string' AS data_type, count(description) AS non_null_count FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 9 AS position, 'is_active' AS column_name, 'boolean' AS data_type, count(is_active) AS non_null_count FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 10 AS position, 'launched_date' AS column_name, 'date' AS data_type, count(launched_date) AS non_null_count FROM dim_product
UNION ALL
SELECT 'dim_store' AS table_name, 0 AS position, 'store_id' AS column_name, 'bigint' AS data_type, count(store_id) AS non_null_count FROM dim_store
UNION ALL
SELECT 'dim_store' AS table_name, 1 AS position, 'store_name' AS column_name, 'string' AS data_type, count(store_name) AS non_null_count FROM dim_store
UNION ALL
SELECT 'dim_store' AS table_name, 2 AS position, 'store_type' AS column_name, 'string' AS data_type, count(store_type) AS non_null_count FROM dim_store
UNION ALL
SELECT 'dim_store' AS table_name, 3 AS position, 'city' AS column_name, 'string' AS data_type, count(city) AS non_null_count FROM dim_store
UNION ALL
SELECT 'dim_store' AS table_name, 4 AS position, 'country' AS column_name, 'string' AS data_type, count(country) AS non_null_count FROM dim_store
UNION ALL
SELECT 'dim_store' AS table_name, 5 AS position, 'region' AS column_name, 'string' AS data_type, count(region) AS non_null_count FROM dim_store
UNION ALL
SELECT 'dim_store' AS table_name, 6 AS position, 'opened_date' AS column_name, 'date' AS data_type, count(opened_date) AS non_null_count FROM dim_store
UNION ALL
SELECT 'dim_store' AS table_name, 7 AS position, 'closed_date' AS column_name, 'date' AS data_type, count(closed_date) AS non_null_count FROM dim_store
UNION ALL
SELECT 'dim_date' AS table_name, 0 AS position, 'date_key' AS column_name, 'int' AS data_type, count(date_key) AS non_null_count FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 1 AS position, 'full_date' AS column_name, 'date' AS data_type, count(full_date) AS non_null_count FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 2 AS position, 'year' AS column_name, 'int' AS data_type, count(year) AS non_null_count FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 3 AS position, 'quarter' AS column_name, 'int' AS data_type, count(quarter) AS non_null_count FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 4 AS position, 'month' AS column_name, 'int' AS data_type, count(month) AS non_null_count FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 5 AS position, 'month_name' AS column_name, 'string' AS data_type, count(month_name) AS non_null_count FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 6 AS position, 'week_start' AS column_name, 'date' AS data_type, count(week_start) AS non_null_count FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 7 AS position, 'day_of_week' AS column_name, 'int' AS data_type, count(day_of_week) AS non_null_count FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 8 AS position, 'day_name' AS column_name, 'string' AS data_type, count(day_name) AS non_null_count FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 9 AS position, 'is_weekend' AS column_name, 'boolean' AS data_type, count(is_weekend) AS non_null_count FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 10 AS position, 'is_holiday' AS column_name, 'boolean' AS data_type, count(is_holiday) AS non_null_count FROM dim_date
UNION ALL
SELECT 'fetch_results' AS table_name, 0 AS position, 'run_ts' AS column_name, 'timestamp_ntz' AS data_type, count(run_ts) AS non_null_count FROM fetch_results
UNION ALL
SELECT 'fetch_results' AS table_name, 1 AS position, 'source_order' AS column_name, 'int' AS data_type, count(source_order) AS non_null_count FROM fetch_results
UNION ALL
SELECT 'fetch_results' AS table_name, 2 AS position, 'url' AS column_name, 'string' AS data_type, count(url) AS non_null_count FROM fetch_results
UNION ALL
SELECT 'fetch_results' AS table_name, 3 AS position, 'status_code' AS column_name, 'int' AS data_type, count(status_code) AS non_null_count FROM fetch_results
UNION ALL
SELECT 'fetch_results' AS table_name, 4 AS position, 'body' AS column_name, 'binary' AS data_type, count(body) AS non_null_count FROM fetch_results
UNION ALL
SELECT 'fetch_results' AS table_name, 5 AS position, 'transport_error' AS column_name, 'string' AS data_type, count(transport_error) AS non_null_count FROM fetch_results
UNION ALL
SELECT 'fetch_results' AS table_name, 6 AS position, 'elapsed_ms' AS column_name, 'int' AS data_type, count(elapsed_ms) AS non_null_count FROM fetch_results
