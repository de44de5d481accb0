-- Headline sales and returns measures per calendar day.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), ret AS (SELECT DISTINCT * FROM fact_returns),
s AS (
  SELECT CAST(sale_ts AS DATE) AS day, count(DISTINCT order_id) AS n_orders,
         count(DISTINCT customer_id) AS n_customers, sum(quantity) AS units,
         CAST(sum(net_amount) AS DECIMAL(38,4)) AS revenue
  FROM cur GROUP BY 1
), r AS (
  SELECT CAST(return_ts AS DATE) AS day, sum(returned_quantity) AS returned_units,
         CAST(sum(refund_amount) AS DECIMAL(38,4)) AS refunds
  FROM ret GROUP BY 1
)
SELECT coalesce(s.day, r.day) AS day,
       coalesce(n_orders, 0) AS n_orders, coalesce(n_customers, 0) AS n_customers,
       coalesce(units, 0) AS units, coalesce(revenue, 0) AS revenue,
       CASE WHEN coalesce(n_orders, 0) = 0 THEN NULL ELSE coalesce(revenue, 0) / n_orders END AS avg_order_value,
       coalesce(returned_units, 0) AS returned_units, coalesce(refunds, 0) AS refunds,
       coalesce(revenue, 0) - coalesce(refunds, 0) AS net_revenue,
       CASE WHEN coalesce(units, 0) = 0 THEN NULL ELSE coalesce(returned_units, 0) / units END AS return_rate
FROM s FULL OUTER JOIN r ON s.day = r.day
