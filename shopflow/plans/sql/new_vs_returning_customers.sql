-- New, returning and guest buyers per month.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), firsts AS (
  SELECT customer_id, date_trunc('month', min(sale_ts))::DATE AS cohort FROM cur
  WHERE customer_id IS NOT NULL GROUP BY 1
), act AS (
  SELECT DISTINCT customer_id, date_trunc('month', sale_ts)::DATE AS period FROM cur WHERE customer_id IS NOT NULL
), axis AS (
  SELECT unnest(generate_series(date_trunc('month', min(sale_ts)), date_trunc('month', max(sale_ts)), INTERVAL 1 MONTH))::DATE AS period FROM cur
), b AS (
  SELECT period, count(*) FILTER (WHERE cohort = period) AS new_customers,
         count(*) FILTER (WHERE cohort < period) AS returning_customers
  FROM act JOIN firsts USING (customer_id) GROUP BY 1
), g AS (
  SELECT date_trunc('month', sale_ts)::DATE AS period, count(DISTINCT order_id) AS guest_orders
  FROM cur WHERE customer_id IS NULL GROUP BY 1
)
SELECT axis.period, coalesce(new_customers, 0) AS new_customers,
       coalesce(returning_customers, 0) AS returning_customers, coalesce(guest_orders, 0) AS guest_orders
FROM axis LEFT JOIN b USING (period) LEFT JOIN g USING (period)
