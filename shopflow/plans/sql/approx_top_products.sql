-- Products on at least 0.2% of current sale lines with their exact line counts.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), c AS (SELECT product_id, count(*) AS est_lines FROM cur GROUP BY 1)
SELECT product_id, est_lines FROM c WHERE est_lines >= 0.002 * (SELECT count(*) FROM cur)
