-- Units, revenue, category share and rank per product sold.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), agg AS (
  SELECT product_id, sum(quantity) AS units, sum(net_amount) AS revenue FROM cur GROUP BY 1
), j AS (
  SELECT a.*, p.product_name, lower(trim(p.category)) AS category FROM agg a LEFT JOIN dim_product p USING (product_id)
)
SELECT product_id, product_name, category, units, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY category) = 0 THEN NULL
            ELSE revenue / sum(revenue) OVER (PARTITION BY category) END AS category_share,
       CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS INTEGER) AS category_rank
FROM j
