-- Orders, units and revenue by store, country, region and in total.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), j AS (
  SELECT c.*, d.region, d.country FROM cur c LEFT JOIN dim_store d USING (store_id)
)
SELECT CASE grouping(region, country, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'country'
            WHEN 3 THEN 'region' ELSE 'total' END AS level,
       region, country, store_id, count(DISTINCT order_id) AS n_orders,
       sum(quantity) AS units, sum(net_amount) AS revenue
FROM j GROUP BY ROLLUP (region, country, store_id)
