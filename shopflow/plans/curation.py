"""Curated tables: sales lines, the current customer dimension, returns,
the customer history and the sales quarantine.

Tables live below ``dataset_dir(spark, root, "curated")``:

* ``sales/sale_month=<date>/``       one row per sale line, latest version
* ``customers/customer_bucket=<n>/`` one row per customer, latest version
* ``returns/return_month=<date>/``   one row per return
* ``customer_versions/``, ``customer_history/``  type-2 history
* ``sales_valid/``, ``sales_quarantine/``        validated sale rows

Merges are idempotent, so every job can be rerun or fed the same batch
again without changing its table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.columns import month_start
from shopflow.operators import customers as CU
from shopflow.operators import quality as Q
from shopflow.session import cut_lineage, dataset_dir
from shopflow.sources.curated import merge_latest, read_curated, replace_partitions, write_partitions
from shopflow.sources.tables import read_table

CUSTOMER_BUCKETS = 16

SALES_COLUMNS = ["order_id", "line_no", "customer_id", "product_id", "store_id", "sale_ts", "date_key",
                 "quantity", "unit_price", "discount", "gross_amount", "net_amount", "channel",
                 "promo_code", "loaded_at"]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email", "segment", "country", "city",
                    "signup_date", "updated_at"]
RETURN_COLUMNS = ["return_id", "order_id", "line_no", "customer_id", "product_id", "store_id",
                  "return_ts", "date_key", "returned_quantity", "refund_amount", "reason", "loaded_at"]


def _out(spark: SparkSession, root: str) -> str:
    return dataset_dir(spark, root, "curated")


def merge_sales_batch(spark: SparkSession, table: str, batch: DataFrame,
                      before: Callable[[DataFrame], None] | None = None) -> None:
    """Merge a batch of the sales feed into the curated sales table."""
    merge_latest(spark, table, batch.withColumn("sale_month", month_start("sale_ts")),
                 ["order_id", "line_no"], "loaded_at", "sale_month", before=before)


def merge_customer_batch(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Merge a batch of the customer export into the current dimension."""
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_BUCKETS)).cast("int")
    merge_latest(spark, table, batch.withColumn("customer_bucket", bucket),
                 ["customer_id"], "updated_at", "customer_bucket")


def merge_returns_batch(spark: SparkSession, table: str, batch: DataFrame,
                        before: Callable[[DataFrame], None] | None = None) -> None:
    """Load a batch of returns; a return already stored is left as it is."""
    merge_latest(spark, table, batch.withColumn("return_month", month_start("return_ts")),
                 ["return_id"], "loaded_at", "return_month", before=before)


def sales_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the sales feed into the curated sales table and return it."""
    table = f"{_out(spark, root)}/sales"
    merge_sales_batch(spark, table, read_table(spark, root, "fact_sales"))
    return read_curated(spark, table, SALES_COLUMNS)


def customer_dim_upsert(spark: SparkSession, root: str) -> DataFrame:
    table = f"{_out(spark, root)}/customers"
    merge_customer_batch(spark, table, read_table(spark, root, "dim_customer"))
    return read_curated(spark, table, CUSTOMER_COLUMNS)


def returns_dedup(spark: SparkSession, root: str) -> DataFrame:
    table = f"{_out(spark, root)}/returns"
    merge_returns_batch(spark, table, read_table(spark, root, "fact_returns"))
    return read_curated(spark, table, RETURN_COLUMNS)


def record_customer_history(spark: SparkSession, out: str, export: DataFrame) -> DataFrame:
    """Add the export's versions to the stored versions and rewrite the
    type-2 history from them."""
    versions = f"{out}/customer_versions"
    merge_latest(spark, versions, export.withColumn("customer_bucket", F.pmod(
        F.xxhash64("customer_id"), F.lit(CUSTOMER_BUCKETS)).cast("int")),
        ["customer_id", "updated_at"], "updated_at", "customer_bucket")
    stored = spark.read.parquet(versions)
    history = cut_lineage(CU.customer_scd2_history(stored).withColumn(
        "customer_bucket", F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_BUCKETS)).cast("int")))
    write_partitions(history, f"{out}/customer_history", "customer_bucket")
    return spark.read.parquet(f"{out}/customer_history").drop("customer_bucket")


def customer_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    return record_customer_history(spark, _out(spark, root), read_table(spark, root, "dim_customer"))


def sales_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Validate every delivered sale row; valid rows go to the curated
    table, the others to the quarantine with their reasons."""
    out = _out(spark, root)

    def t(name):
        return read_table(spark, root, name)

    checked = cut_lineage(Q.validate_sales(t("fact_sales"), t("dim_product"), t("dim_customer"),
                                           t("dim_store")).withColumn("sale_month", month_start("sale_ts")))
    months = {str(r[0]) for r in checked.select("sale_month").distinct().collect()}
    for rows, table in ((checked.where("valid").drop("valid", "reasons"), "sales_valid"),
                        (checked.where(~F.col("valid")), "sales_quarantine")):
        replace_partitions(spark, rows, f"{out}/{table}", "sale_month", months)
    return checked.select("order_id", "line_no", "loaded_at", "valid", "reasons")
