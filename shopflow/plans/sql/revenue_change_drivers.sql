-- Month-over-month revenue change of each category by volume, price and assortment.
WITH m AS (
  SELECT product_id, CAST(date_trunc('month', sale_ts) AS DATE) AS period, sum(quantity) AS u, sum(net_amount) AS r
  FROM (SELECT * FROM fact_sales
        QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1)
  GROUP BY 1, 2
), later AS (SELECT product_id, CAST(period + INTERVAL 1 MONTH AS DATE) AS period, u, r FROM m),
p AS (
  SELECT coalesce(m.product_id, l.product_id) AS product_id, coalesce(m.period, l.period) AS period,
         coalesce(m.u, 0) AS u, coalesce(m.r, 0) AS r, coalesce(l.u, 0) AS u0, coalesce(l.r, 0) AS r0
  FROM m FULL JOIN later l ON m.product_id = l.product_id AND m.period = l.period
), e AS (
  SELECT *, u > 0 AND u0 > 0 AS both_months FROM p
  WHERE period > (SELECT min(period) FROM m) AND period <= (SELECT max(period) FROM m)
)
SELECT period, coalesce(lower(trim(category)), 'unknown') AS category_key,
       CAST(sum(r - r0) AS DECIMAL(38,4)) AS revenue_change,
       coalesce(sum((u - u0) * CAST(r0 AS DOUBLE) / u0) FILTER (both_months), 0) AS volume_effect,
       coalesce(sum(r - u * CAST(r0 AS DOUBLE) / u0) FILTER (both_months), 0) AS price_effect,
       coalesce(sum(CAST(r - r0 AS DOUBLE)) FILTER (NOT both_months), 0) AS assortment_effect
FROM e LEFT JOIN dim_product USING (product_id) GROUP BY 1, 2
