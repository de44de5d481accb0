-- Returns without a sale, or returning more units, money or earlier than sold.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), ret AS (SELECT DISTINCT * FROM fact_returns)
SELECT r.return_id, r.order_id, r.line_no,
       list_filter([
         CASE WHEN c.order_id IS NULL THEN 'no_sale' END,
         CASE WHEN r.returned_quantity > c.quantity THEN 'over_quantity' END,
         CASE WHEN r.refund_amount > c.net_amount THEN 'over_refund' END,
         CASE WHEN r.return_ts < c.sale_ts THEN 'before_sale' END], lambda x: x IS NOT NULL) AS flags
FROM ret r LEFT JOIN cur c ON c.order_id = r.order_id AND c.line_no = r.line_no
WHERE c.order_id IS NULL OR r.returned_quantity > c.quantity OR r.refund_amount > c.net_amount
   OR r.return_ts < c.sale_ts
