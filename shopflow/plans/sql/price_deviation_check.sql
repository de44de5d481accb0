-- Sale lines priced more than three times above or below list price.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
)
SELECT c.order_id, c.line_no, c.product_id, c.unit_price, p.list_price,
       c.unit_price::DOUBLE / p.list_price::DOUBLE AS ratio,
       CASE WHEN c.unit_price > 3 * p.list_price THEN 'high' ELSE 'low' END AS direction
FROM cur c JOIN dim_product p USING (product_id)
WHERE c.unit_price > 0 AND p.list_price > 0
  AND (c.unit_price > 3 * p.list_price OR c.unit_price * 3 < p.list_price)
