-- Late and early deliveries per sale day.
WITH d AS (SELECT DISTINCT * FROM fact_sales),
x AS (SELECT CAST(sale_ts AS DATE) AS sale_date, date_diff('microsecond', sale_ts, loaded_at) / 3600000000.0 AS h FROM d)
SELECT sale_date, count(*) AS n_rows, count(*) FILTER (WHERE h > 48) AS late_rows,
       count(*) FILTER (WHERE h < 0) AS early_rows, max(h) AS max_delay_hours
FROM x GROUP BY 1
