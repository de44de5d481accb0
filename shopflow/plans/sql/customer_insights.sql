-- Spend, orders and first and last purchase per buying customer.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), cust AS (
  SELECT * FROM dim_customer
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), agg AS (
  SELECT customer_id, count(DISTINCT order_id) AS n_orders, sum(quantity) AS units,
         sum(net_amount) AS revenue, min(sale_ts) AS first_sale, max(sale_ts) AS last_sale
  FROM cur WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT a.customer_id, c.customer_name, c.segment, a.n_orders, a.units, a.revenue,
       a.revenue / a.n_orders AS avg_order_value, a.first_sale, a.last_sale
FROM agg a LEFT JOIN cust c USING (customer_id)
