-- Recency, frequency and monetary scores 1..5 per buying customer.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), ref AS (SELECT max(CAST(sale_ts AS DATE)) AS ref_date FROM cur),
f AS (
  SELECT customer_id, CAST(date_diff('day', max(CAST(sale_ts AS DATE)), (SELECT ref_date FROM ref)) AS INTEGER) AS recency_days,
         count(DISTINCT order_id) AS frequency, sum(net_amount) AS monetary
  FROM cur WHERE customer_id IS NOT NULL GROUP BY 1
), n AS (SELECT count(*) AS n FROM f),
s AS (
  SELECT customer_id, recency_days, frequency, monetary,
    CAST(1 + floor(5 * (count(*) OVER (ORDER BY recency_days DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                        - count(*) OVER (PARTITION BY recency_days)) / (SELECT n FROM n)) AS INTEGER) AS r_score,
    CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / (SELECT n FROM n)) AS INTEGER) AS f_score,
    CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / (SELECT n FROM n)) AS INTEGER) AS m_score
  FROM f
)
SELECT *, r_score * 100 + f_score * 10 + m_score AS rfm FROM s
