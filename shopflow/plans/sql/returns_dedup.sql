-- One row per return.
SELECT DISTINCT return_id, order_id, line_no, customer_id, product_id, store_id, return_ts, date_key,
       returned_quantity, refund_amount, reason, loaded_at
FROM fact_returns
