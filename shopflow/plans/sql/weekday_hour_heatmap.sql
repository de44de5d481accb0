-- Orders and revenue per ISO weekday and hour, all 168 cells.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), agg AS (
  SELECT isodow(sale_ts) AS day_of_week, hour(sale_ts) AS hour,
         count(DISTINCT order_id) AS n_orders, sum(net_amount) AS revenue
  FROM cur GROUP BY 1, 2
), cells AS (
  SELECT d.day_of_week, h.hour FROM range(1, 8) d(day_of_week), range(0, 24) h(hour)
)
SELECT cells.day_of_week, cells.hour, coalesce(n_orders, 0) AS n_orders, coalesce(revenue, 0) AS revenue
FROM cells LEFT JOIN agg USING (day_of_week, hour)
