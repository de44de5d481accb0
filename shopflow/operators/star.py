"""Star join: every current sale line with its customer, product, store and
calendar attributes.

All joins are left joins on the dimension key, so the line count never
changes; dimension keys are unique (customers are reduced to their current
version first).  Spark chooses broadcast or sort-merge per dimension from
its checked size, so a growing customer dimension is not forced into memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Join keys that rows without one are spread over.
SPREAD = 1 << 20


def join_attributes(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left join on a dimension key, in which rows without a key do not meet in one task.

    They join on a number of their own that no dimension row may match; a hot
    key of the dimension is left to Spark's splitting of skewed partitions.
    """
    missing = F.col(key).isNull()
    spread = F.when(missing, F.pmod(F.xxhash64(*fact.columns), F.lit(SPREAD))).otherwise(F.col(key))
    other = dim.withColumnRenamed(key, "_dim_key").withColumn("_known", F.lit(False))
    joined = fact.withColumns({"_key": spread, "_missing": missing}).join(
        other, (F.col("_key") == F.col("_dim_key")) & (F.col("_missing") == F.col("_known")), "left")
    return joined.drop("_key", "_missing", "_dim_key", "_known")


def enrich_fact(fact: DataFrame, customers: DataFrame, products: DataFrame,
                stores: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Every row of a fact (sales or returns) with all its columns and the
    customer, product, store and calendar attributes of its keys; NULL
    where a key is NULL or unknown.  ``customers`` must hold one row per
    customer (the current version)."""
    return (fact
            .transform(join_attributes, customers.select("customer_id", "customer_name", "segment"), "customer_id")
            .join(products.select("product_id", "product_name", "category"), "product_id", "left")
            .join(stores.select("store_id", "store_name", "region"), "store_id", "left")
            .join(dim_date.select("date_key", "year", "month"), "date_key", "left"))


def star_enrich(sales: DataFrame, customers: DataFrame, products: DataFrame,
                stores: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Current sale lines with their star attributes, in report columns."""
    lines = sales.select("order_id", "line_no", "customer_id", "product_id", "store_id",
                         F.to_date("sale_ts").alias("sale_date"), "date_key", "quantity", "net_amount")
    return (enrich_fact(lines, customers, products, stores, dim_date)
            .select("order_id", "line_no", "customer_id", "product_id", "store_id", "sale_date",
                    "quantity", "net_amount", "customer_name", "segment", "product_name", "category",
                    "store_name", "region", "year", "month"))
