-- One row per sale line: the row with the latest load time.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
)
SELECT order_id, line_no, customer_id, product_id, store_id, sale_ts, date_key, quantity, unit_price, discount,
       gross_amount, net_amount, channel, promo_code, loaded_at
FROM cur
