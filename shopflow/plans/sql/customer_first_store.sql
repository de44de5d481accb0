-- Store and channel of each customer's first order.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), k AS (
  SELECT *, CASE WHEN channel IS NULL OR trim(channel) = '' THEN NULL ELSE lower(trim(channel)) END AS ch
  FROM cur
), c AS (
  SELECT order_id, min_by(ch, line_no) AS order_channel FROM k WHERE ch IS NOT NULL GROUP BY order_id
), o AS (
  SELECT customer_id, order_id, store_id, sale_ts, order_channel
  FROM k LEFT JOIN c USING (order_id) WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, order_id ORDER BY sale_ts, line_no) = 1
)
SELECT customer_id, order_id AS first_order_id, store_id AS first_store_id, sale_ts AS first_sale,
       coalesce(order_channel, 'unknown') AS first_channel
FROM o
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sale_ts, order_id) = 1
