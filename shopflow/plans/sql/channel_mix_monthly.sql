-- Monthly revenue per normalised channel with its share of the month.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), agg AS (
  SELECT date_trunc('month', sale_ts)::DATE AS period,
         CASE WHEN channel IS NULL OR trim(channel) = '' THEN 'unknown' ELSE lower(trim(channel)) END AS channel_key,
         count(DISTINCT order_id) AS n_orders, sum(net_amount) AS revenue
  FROM cur GROUP BY 1, 2
)
SELECT period, channel_key, n_orders, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY period) = 0 THEN NULL
            ELSE revenue / sum(revenue) OVER (PARTITION BY period) END AS share
FROM agg
