-- Monthly orders, units and revenue with growth, running total and 3-month average.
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
