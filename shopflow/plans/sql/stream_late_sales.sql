-- Distinct sales rows loaded more than 48 hours after the sale.
WITH d AS (SELECT DISTINCT * FROM fact_sales)
SELECT order_id, line_no, loaded_at, sale_ts, store_id,
       date_diff('microsecond', sale_ts, loaded_at) / 3600000000.0 AS delay_hours
FROM d WHERE date_diff('microsecond', sale_ts, loaded_at) > 48 * 3600000000
