-- Each day's sales as known at its end and as known now.
WITH cur AS (
  SELECT *, CAST(sale_ts AS DATE) AS day FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), rep AS (
  SELECT *, CAST(sale_ts AS DATE) AS day FROM fact_sales
  WHERE loaded_at < CAST(sale_ts AS DATE) + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), c AS (
  SELECT day, count(DISTINCT order_id) AS n, sum(net_amount) AS amount,
         coalesce(sum(net_amount) FILTER (NOT EXISTS (
           SELECT 1 FROM rep WHERE rep.order_id = cur.order_id AND rep.line_no = cur.line_no)), 0) AS late
  FROM cur GROUP BY day
), r AS (SELECT day, count(DISTINCT order_id) AS n, sum(net_amount) AS amount FROM rep GROUP BY day),
j AS (
  SELECT coalesce(c.day, r.day) AS day, coalesce(r.n, 0) AS reported_orders, coalesce(c.n, 0) AS current_orders,
         coalesce(r.amount, 0) AS reported_revenue, coalesce(c.amount, 0) AS current_revenue,
         coalesce(c.late, 0) AS late_revenue
  FROM c FULL JOIN r ON c.day = r.day
)
SELECT *, current_revenue - reported_revenue - late_revenue AS corrected_revenue,
       CAST(current_revenue - reported_revenue AS DOUBLE) / nullif(CAST(reported_revenue AS DOUBLE), 0) AS change_share
FROM j
