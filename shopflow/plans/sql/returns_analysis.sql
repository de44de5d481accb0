-- Sales against returns per product category.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), ret AS (SELECT DISTINCT * FROM fact_returns), cat AS (SELECT product_id, lower(trim(category)) AS category FROM dim_product),
s AS (
  SELECT cat.category, sum(quantity) AS units, sum(net_amount) AS revenue
  FROM cur LEFT JOIN cat USING (product_id) GROUP BY 1
), r AS (
  SELECT cat.category, sum(returned_quantity) AS returned_units, sum(refund_amount) AS refunds
  FROM ret LEFT JOIN cat USING (product_id) GROUP BY 1
)
SELECT coalesce(s.category, r.category) AS category, coalesce(units, 0) AS units,
       coalesce(revenue, 0) AS revenue, coalesce(returned_units, 0) AS returned_units,
       coalesce(refunds, 0) AS refunds, coalesce(revenue, 0) - coalesce(refunds, 0) AS net_revenue,
       CASE WHEN coalesce(units, 0) = 0 THEN NULL ELSE coalesce(returned_units, 0) / units END AS return_rate
FROM s FULL OUTER JOIN r ON s.category IS NOT DISTINCT FROM r.category
