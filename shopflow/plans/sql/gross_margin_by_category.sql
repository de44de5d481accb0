-- Revenue, cost of goods and margin per product category.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), j AS (
  SELECT c.quantity, c.net_amount, lower(trim(p.category)) AS category, p.unit_cost
  FROM cur c LEFT JOIN dim_product p USING (product_id)
), a AS (
  SELECT category,
         coalesce(sum(net_amount) FILTER (WHERE unit_cost IS NOT NULL), 0) AS revenue,
         coalesce(sum(quantity * unit_cost) FILTER (WHERE unit_cost IS NOT NULL), 0) AS cost,
         count(*) FILTER (WHERE unit_cost IS NULL) AS lines_without_cost
  FROM j GROUP BY 1
)
SELECT category, revenue, cost, revenue - cost AS margin,
       CASE WHEN revenue = 0 THEN NULL ELSE (revenue - cost) / revenue END AS margin_pct, lines_without_cost
FROM a
