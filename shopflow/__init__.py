"""shopflow: retail ingestion and analytics on Spark.

Fetch runs, CSV-to-Parquet migration, curated tables, analytics, reports
and streaming jobs over a retail star, written with the DataFrame API.
"""
