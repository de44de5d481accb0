-- Every daily KPI beside the previous calendar day's value, with growth.
WITH k AS (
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
), axis AS (
  SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM k
), filled AS (
  SELECT axis.day, coalesce(n_orders, 0) AS n_orders, coalesce(n_customers, 0) AS n_customers,
         coalesce(units, 0) AS units, coalesce(revenue, 0) AS revenue, avg_order_value,
         coalesce(returned_units, 0) AS returned_units, coalesce(refunds, 0) AS refunds,
         coalesce(net_revenue, 0) AS net_revenue, return_rate
  FROM axis LEFT JOIN k USING (day)
), long AS (
  SELECT day, 'n_orders' AS metric, CAST(n_orders AS DOUBLE) AS value FROM filled
UNION ALL
  SELECT day, 'n_customers' AS metric, CAST(n_customers AS DOUBLE) AS value FROM filled
UNION ALL
  SELECT day, 'units' AS metric, CAST(units AS DOUBLE) AS value FROM filled
UNION ALL
  SELECT day, 'revenue' AS metric, CAST(revenue AS DOUBLE) AS value FROM filled
UNION ALL
  SELECT day, 'avg_order_value' AS metric, CAST(avg_order_value AS DOUBLE) AS value FROM filled
UNION ALL
  SELECT day, 'returned_units' AS metric, CAST(returned_units AS DOUBLE) AS value FROM filled
UNION ALL
  SELECT day, 'refunds' AS metric, CAST(refunds AS DOUBLE) AS value FROM filled
UNION ALL
  SELECT day, 'net_revenue' AS metric, CAST(net_revenue AS DOUBLE) AS value FROM filled
UNION ALL
  SELECT day, 'return_rate' AS metric, CAST(return_rate AS DOUBLE) AS value FROM filled
)
SELECT day, metric, value, lag(value) OVER w AS previous_value,
       CASE WHEN lag(value) OVER w IS NULL OR lag(value) OVER w = 0 THEN NULL
            ELSE (value - lag(value) OVER w) / lag(value) OVER w END AS growth
FROM long WINDOW w AS (PARTITION BY metric ORDER BY day)
