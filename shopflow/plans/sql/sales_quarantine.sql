-- Every distinct delivered sale row with the validation rules it fails.
WITH d AS (SELECT DISTINCT * FROM fact_sales),
r AS (
  SELECT d.order_id, d.line_no, d.loaded_at,
    list_filter([
      CASE WHEN d.quantity <= 0 THEN 'bad_quantity' END,
      CASE WHEN d.unit_price IS NULL THEN 'missing_price' END,
      CASE WHEN (d.unit_price IS NOT NULL AND d.gross_amount <> d.quantity * d.unit_price)
             OR d.net_amount <> d.gross_amount * (1 - coalesce(d.discount, 0)) THEN 'amount_mismatch' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = d.product_id) THEN 'unknown_product' END,
      CASE WHEN d.customer_id IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = d.customer_id) THEN 'unknown_customer' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM dim_store s WHERE s.store_id = d.store_id) THEN 'unknown_store' END,
      CASE WHEN d.date_key IS DISTINCT FROM CAST(strftime(d.sale_ts, '%Y%m%d') AS INTEGER) THEN 'date_mismatch' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM d
)
SELECT order_id, line_no, loaded_at, len(reasons) = 0 AS valid, reasons FROM r
