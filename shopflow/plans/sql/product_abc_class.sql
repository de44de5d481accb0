-- ABC class of products by cumulative revenue share.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), agg AS (SELECT product_id, sum(net_amount) AS revenue FROM cur GROUP BY 1),
t AS (SELECT sum(revenue) AS total FROM agg),
r AS (
  SELECT product_id, revenue, CAST(row_number() OVER w AS INTEGER) AS revenue_rank,
         coalesce(sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
  FROM agg WINDOW w AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, revenue_rank, (prior + revenue) / (SELECT total FROM t) AS cumulative_share,
       CASE WHEN prior / (SELECT total FROM t) < 0.80 THEN 'A'
            WHEN prior / (SELECT total FROM t) < 0.95 THEN 'B' ELSE 'C' END AS class
FROM r
