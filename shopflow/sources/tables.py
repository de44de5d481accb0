"""Readers for the retail star and the fetch log stored as Parquet.

Every table lives at ``<root>/<name>.parquet``.  Reads are lazy, so column
pruning and filter pushdown reach the Parquet scan from whatever the
calling operator selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAR_TABLES = ("dim_customer", "dim_store", "dim_date", "dim_product",
               "fact_sales", "fact_returns")
INPUT_TABLES = ("fact_sales", "fact_returns", "dim_customer", "dim_product",
                "dim_store", "dim_date", "fetch_results")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of the input folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
