-- Current sale lines with customer, product, store and calendar attributes.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), ret AS (SELECT DISTINCT * FROM fact_returns), cust AS (
  SELECT * FROM dim_customer
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
)
SELECT c.order_id, c.line_no, c.customer_id, c.product_id, c.store_id, CAST(c.sale_ts AS DATE) AS sale_date,
       c.quantity, c.net_amount, k.customer_name, k.segment, p.product_name, p.category, s.store_name, s.region,
       d.year, d.month
FROM cur c LEFT JOIN cust k USING (customer_id) LEFT JOIN dim_product p USING (product_id)
LEFT JOIN dim_store s USING (store_id) LEFT JOIN dim_date d USING (date_key)
