-- Every distinct row of the sales feed once.
SELECT DISTINCT * FROM fact_sales
