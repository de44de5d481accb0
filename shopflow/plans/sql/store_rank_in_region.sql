-- Store rank and revenue share within its region.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), agg AS (SELECT store_id, sum(net_amount) AS revenue FROM cur GROUP BY 1),
j AS (SELECT a.*, s.region FROM agg a LEFT JOIN dim_store s USING (store_id))
SELECT store_id, region, revenue,
       CAST(row_number() OVER (PARTITION BY region ORDER BY revenue DESC, store_id) AS INTEGER) AS region_rank,
       CASE WHEN sum(revenue) OVER (PARTITION BY region) = 0 THEN NULL
            ELSE revenue / sum(revenue) OVER (PARTITION BY region) END AS region_share
FROM j
