-- Type-2 history of the customer export: one row per version.
WITH v AS (SELECT DISTINCT * FROM dim_customer)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, customer_name, email, segment, country, city,
       updated_at AS valid_from, lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
