-- Five best products by revenue in every store.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), agg AS (
  SELECT store_id, product_id, sum(quantity) AS units, sum(net_amount) AS revenue FROM cur GROUP BY 1, 2
)
SELECT store_id, CAST(row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC, product_id) AS INTEGER) AS product_rank,
       product_id, units, revenue
FROM agg QUALIFY product_rank <= 5
