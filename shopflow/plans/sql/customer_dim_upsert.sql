-- One row per customer: the latest version.
SELECT customer_id, customer_name, email, segment, country, city, signup_date, updated_at
FROM dim_customer
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
