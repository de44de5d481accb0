-- Sales, discount and return rate per discount band.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), ret AS (SELECT DISTINCT * FROM fact_returns), b AS (
  SELECT *, CASE WHEN discount IS NULL OR discount = 0 THEN 'none' WHEN discount <= 0.10 THEN '0-10'
                 WHEN discount <= 0.25 THEN '10-25' ELSE '25+' END AS band FROM cur
), rl AS (SELECT order_id, line_no, sum(returned_quantity) AS rq FROM ret GROUP BY 1, 2)
SELECT band, count(*) AS n_lines, sum(quantity) AS units, sum(gross_amount) AS gross,
       sum(net_amount) AS revenue, sum(gross_amount) - sum(net_amount) AS discount_given,
       coalesce(sum(rq), 0) AS returned_units,
       CASE WHEN sum(quantity) = 0 THEN NULL ELSE coalesce(sum(rq), 0) / sum(quantity) END AS return_rate
FROM b LEFT JOIN rl USING (order_id, line_no) GROUP BY 1
