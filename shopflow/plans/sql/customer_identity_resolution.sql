-- Customers grouped into one person by a shared normalised e-mail.
WITH cust AS (
  SELECT * FROM dim_customer
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), k AS (
  SELECT customer_id, nullif(lower(trim(email)), '') AS email_key FROM cust
)
SELECT customer_id, email_key,
       CASE WHEN email_key IS NULL THEN customer_id ELSE min(customer_id) OVER (PARTITION BY email_key) END AS entity_id,
       CASE WHEN email_key IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY email_key) END AS entity_size
FROM k
