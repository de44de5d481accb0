-- Orders, units and revenue per store and sale day over current lines.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
)
SELECT store_id, CAST(sale_ts AS DATE) AS sale_date, count(DISTINCT order_id) AS n_orders,
       sum(quantity) AS units, sum(net_amount) AS revenue
FROM cur GROUP BY 1, 2
