-- Store monthly revenue against the same month one year earlier.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), m AS (
  SELECT store_id, date_trunc('month', sale_ts)::DATE AS period, sum(net_amount) AS revenue
  FROM cur GROUP BY 1, 2
), first_month AS (SELECT min(period) AS fm FROM m)
SELECT a.store_id, a.period, a.revenue,
       CASE WHEN (a.period - INTERVAL 12 MONTH)::DATE < (SELECT fm FROM first_month) THEN NULL
            ELSE coalesce(b.revenue, 0) END AS prev_year_revenue,
       CASE WHEN (a.period - INTERVAL 12 MONTH)::DATE < (SELECT fm FROM first_month) OR coalesce(b.revenue, 0) = 0 THEN NULL
            ELSE (a.revenue - b.revenue) / b.revenue END AS yoy_growth
FROM m a LEFT JOIN m b ON b.store_id = a.store_id AND b.period = (a.period - INTERVAL 12 MONTH)::DATE
