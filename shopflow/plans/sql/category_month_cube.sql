-- Units and revenue per product category and month with all subtotals.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), j AS (
  SELECT lower(trim(p.category)) AS category, date_trunc('month', c.sale_ts)::DATE AS period,
         c.quantity, c.net_amount
  FROM cur c LEFT JOIN dim_product p USING (product_id)
)
SELECT category, period, grouping(category) = 1 AS all_categories,
       grouping(period) = 1 AS all_months, sum(quantity) AS units, sum(net_amount) AS revenue
FROM j GROUP BY CUBE (category, period)
