-- Product pairs in at least three baskets with support and lift.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), b AS (SELECT DISTINCT order_id, product_id FROM cur),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
single AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS pair_orders
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT product_a, product_b, pair_orders, pair_orders / (SELECT n FROM n) AS support,
       (pair_orders / (SELECT n FROM n)) / ((sa.c / (SELECT n FROM n)) * (sb.c / (SELECT n FROM n))) AS lift
FROM pairs JOIN single sa ON sa.product_id = product_a JOIN single sb ON sb.product_id = product_b
