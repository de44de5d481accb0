-- Weekly revenue per store over the common week axis, gaps filled.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), m AS (
  SELECT store_id, date_trunc('week', sale_ts)::DATE AS week_start, count(DISTINCT order_id) AS n_orders,
         sum(quantity) AS units, sum(net_amount) AS revenue
  FROM cur GROUP BY 1, 2
), weeks AS (
  SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start FROM m
), stores AS (SELECT DISTINCT store_id FROM m),
f AS (
  SELECT s.store_id, w.week_start, coalesce(n_orders, 0) AS n_orders, coalesce(units, 0) AS units,
         coalesce(revenue, 0) AS revenue
  FROM stores s CROSS JOIN weeks w LEFT JOIN m ON m.store_id = s.store_id AND m.week_start = w.week_start
)
SELECT store_id, week_start, n_orders, units, revenue,
       CASE WHEN lag(revenue) OVER w IS NULL OR lag(revenue) OVER w = 0 THEN NULL
            ELSE (revenue - lag(revenue) OVER w) / lag(revenue) OVER w END AS growth,
       sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue,
       avg(revenue::DOUBLE) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS moving_avg_revenue
FROM f WINDOW w AS (PARTITION BY store_id ORDER BY week_start)
