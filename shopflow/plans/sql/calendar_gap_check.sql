-- Days of the sales period without sales or without a calendar row.
WITH cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
), days AS (SELECT DISTINCT CAST(sale_ts AS DATE) AS day FROM cur),
axis AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM days)
SELECT a.day, d.day IS NOT NULL AS has_sales,
       EXISTS (SELECT 1 FROM dim_date c WHERE c.full_date = a.day) AS in_calendar
FROM axis a LEFT JOIN days d USING (day)
WHERE d.day IS NULL OR NOT EXISTS (SELECT 1 FROM dim_date c WHERE c.full_date = a.day)
