-- Returns, units and refunds per cleaned return reason.
WITH ret AS (SELECT DISTINCT * FROM fact_returns),
k AS (
  SELECT coalesce(nullif(trim(regexp_replace(lower(nfc_normalize(reason)), '\s+', ' ', 'g')), ''), 'unspecified') AS reason_key,
         returned_quantity, refund_amount
  FROM ret
)
SELECT reason_key, count(*) AS n_returns, sum(returned_quantity) AS returned_units, sum(refund_amount) AS refunds
FROM k GROUP BY 1
