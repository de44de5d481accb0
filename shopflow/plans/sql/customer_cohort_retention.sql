-- Share of each first-purchase month cohort buying in each later month.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), firsts AS (
  SELECT customer_id, date_trunc('month', min(sale_ts))::DATE AS cohort FROM cur
  WHERE customer_id IS NOT NULL GROUP BY 1
), act AS (
  SELECT DISTINCT customer_id, date_trunc('month', sale_ts)::DATE AS period FROM cur WHERE customer_id IS NOT NULL
), last_m AS (SELECT date_trunc('month', max(sale_ts))::DATE AS lm FROM cur),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1),
axis AS (
  SELECT cohort, cohort_size,
         unnest(range(0, CAST(date_diff('month', cohort, (SELECT lm FROM last_m)) AS BIGINT) + 1)) AS month_offset
  FROM sizes
), a AS (
  SELECT f.cohort, CAST(date_diff('month', f.cohort, act.period) AS BIGINT) AS month_offset, count(*) AS active_customers
  FROM act JOIN firsts f USING (customer_id) GROUP BY 1, 2
)
SELECT axis.cohort, CAST(axis.month_offset AS INTEGER) AS month_offset, cohort_size,
       coalesce(active_customers, 0) AS active_customers,
       coalesce(active_customers, 0) / cohort_size AS retention
FROM axis LEFT JOIN a USING (cohort, month_offset)
