-- Stored chart tables: points of the monthly revenue, top customer, top product and return rate charts.
WITH trend AS (
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), m AS (
  SELECT date_trunc('month', sale_ts)::DATE AS period, count(DISTINCT order_id) AS n_orders,
         sum(quantity) AS units, sum(net_amount) AS revenue
  FROM cur GROUP BY 1
), axis AS (
  SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period FROM m
), f AS (
  SELECT axis.period, coalesce(n_orders, 0) AS n_orders, coalesce(units, 0) AS units,
         coalesce(revenue, 0) AS revenue
  FROM axis LEFT JOIN m USING (period)
)
SELECT period, n_orders, units, revenue,
       CASE WHEN lag(revenue) OVER w IS NULL OR lag(revenue) OVER w = 0 THEN NULL
            ELSE (revenue - lag(revenue) OVER w) / lag(revenue) OVER w END AS growth,
       sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue,
       avg(revenue::DOUBLE) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_revenue
FROM f WINDOW w AS (ORDER BY period)
), ra AS (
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
), cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), tc AS (
  SELECT customer_id, sum(net_amount) AS revenue FROM cur WHERE customer_id IS NOT NULL GROUP BY 1
  ORDER BY revenue DESC, customer_id LIMIT 10
), tp AS (
  SELECT product_id, sum(net_amount) AS revenue FROM cur GROUP BY 1 ORDER BY revenue DESC, product_id LIMIT 10
)
SELECT 'monthly_revenue' AS chart, CAST(row_number() OVER (ORDER BY period) AS INTEGER) AS position,
       strftime(period, '%Y-%m') AS label, CAST(revenue AS DOUBLE) AS value FROM trend
UNION ALL
SELECT 'top_customers', CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER),
       CAST(customer_id AS VARCHAR), CAST(revenue AS DOUBLE) FROM tc
UNION ALL
SELECT 'top_products', CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER),
       CAST(product_id AS VARCHAR), CAST(revenue AS DOUBLE) FROM tp
UNION ALL
SELECT 'return_rate_by_category', CAST(row_number() OVER (ORDER BY category NULLS LAST) AS INTEGER),
       coalesce(category, 'unknown'), return_rate FROM ra
