-- Monthly revenue by the customer segment that was valid when each sale happened.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), v AS (
  SELECT DISTINCT ON (customer_id, updated_at) customer_id, updated_at, lower(trim(segment)) AS segment
  FROM dim_customer
), lines AS (
  SELECT cur.*, coalesce(
           (SELECT max_by(struct_pack(s := v.segment), v.updated_at) FROM v
            WHERE v.customer_id = cur.customer_id AND v.updated_at <= cur.sale_ts),
           (SELECT min_by(struct_pack(s := v.segment), v.updated_at) FROM v
            WHERE v.customer_id = cur.customer_id)).s AS segment
  FROM cur
)
SELECT CAST(date_trunc('month', sale_ts) AS DATE) AS period,
       coalesce(nullif(segment, ''), 'unknown') AS segment_key,
       count(DISTINCT customer_id) AS n_customers, count(DISTINCT order_id) AS n_orders,
       CAST(sum(net_amount) AS DECIMAL(38,4)) AS revenue
FROM lines GROUP BY 1, 2
