-- Returns, units and refunds per return day, each return once.
WITH ret AS (SELECT DISTINCT * FROM fact_returns)
SELECT CAST(return_ts AS DATE) AS return_date, count(DISTINCT return_id) AS n_returns,
       sum(returned_quantity) AS returned_units, sum(refund_amount) AS refunds
FROM ret GROUP BY 1
