-- Orders and value by number of current lines per order.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), o AS (SELECT order_id, count(*) AS lines_per_order, sum(net_amount) AS net FROM cur GROUP BY 1)
SELECT lines_per_order, count(*) AS n_orders, sum(net) AS revenue, sum(net) / count(*) AS avg_order_value
FROM o GROUP BY 1
