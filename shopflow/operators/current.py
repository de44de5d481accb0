"""The cleaned views of the raw feeds that every analysis starts from.

* current sale lines: one row per ``(order_id, line_no)``, the one with the
  latest ``loaded_at`` (exact re-sends and superseded corrections dropped);
* unique returns: one row per ``return_id`` (re-sends are identical);
* current customers: one row per ``customer_id``, the latest ``updated_at``;
* product categories: the category spelling normalised.

The latest-version picks use a ``row_number() == 1`` window.  Spark plans it
with a map-side ``WindowGroupLimit`` before the shuffle, so only one row per
key and input partition crosses the network even when a key was re-sent
many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import category_key

SALE_KEY = ("order_id", "line_no")


def latest_per_key(df: DataFrame, keys, order_col: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col``.

    Rows that tie on key and ``order_col`` must be copies of each other; one
    of them is kept.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def current_sales(fact_sales: DataFrame) -> DataFrame:
    """Current sale lines: the latest delivered version of every line."""
    return latest_per_key(fact_sales, SALE_KEY, "loaded_at")


def unique_returns(fact_returns: DataFrame) -> DataFrame:
    """One row per return; rows sharing a ``return_id`` are identical."""
    return fact_returns.dropDuplicates(["return_id"])


def current_customers(dim_customer: DataFrame) -> DataFrame:
    """The latest version of every customer."""
    return latest_per_key(dim_customer, ["customer_id"], "updated_at")


def product_categories(dim_product: DataFrame) -> DataFrame:
    """``product_id`` with its normalised category (product ids are unique)."""
    return dim_product.select("product_id", category_key("category").alias("category"))
