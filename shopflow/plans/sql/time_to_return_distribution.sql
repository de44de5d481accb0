-- Returns by whole days between sale and return.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), ret AS (SELECT DISTINCT * FROM fact_returns)
SELECT CAST(floor(date_diff('microsecond', c.sale_ts, r.return_ts) / 86400000000) AS INTEGER) AS days_to_return,
       count(*) AS n_returns, sum(r.returned_quantity) AS returned_units
FROM ret r JOIN cur c ON c.order_id = r.order_id AND c.line_no = r.line_no
GROUP BY 1
