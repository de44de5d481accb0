"""The standard sales and returns measures, as aggregate expressions.

* ``revenue`` sum of ``net_amount`` (after discount, before refunds)
* ``units`` sum of ``quantity``; ``n_orders`` distinct orders
* ``returned_units``, ``refunds`` from the returns feed
* ``avg_order_value`` = revenue / n_orders, ``net_revenue`` = revenue - refunds,
  ``return_rate`` = returned_units / units

A missing sum or count is 0 and a ratio over a zero or missing denominator
is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import money, safe_ratio


def revenue(c="net_amount") -> Column:
    return money(F.sum(c)).alias("revenue")


def units(c="quantity") -> Column:
    return F.sum(c).cast("bigint").alias("units")


def n_orders() -> Column:
    return F.countDistinct("order_id").alias("n_orders")


def sales_aggs(with_customers: bool = False) -> list[Column]:
    aggs = [n_orders()]
    if with_customers:
        aggs.append(F.countDistinct("customer_id").alias("n_customers"))
    return aggs + [units(), revenue()]


def return_aggs() -> list[Column]:
    return [F.sum("returned_quantity").cast("bigint").alias("returned_units"),
            money(F.sum("refund_amount")).alias("refunds")]


def fill_sales_returns(df: DataFrame, with_customers: bool = False) -> DataFrame:
    """Zero-fill the measures of a sales/returns outer join and derive ratios."""
    counts = ["n_orders", "units", "returned_units"] + (["n_customers"] if with_customers else [])
    out = df
    for c in counts:
        if c in df.columns:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    for c in ("revenue", "refunds"):
        if c in df.columns:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("decimal(38,4)")))
    if "n_orders" in out.columns:
        out = out.withColumn("avg_order_value", safe_ratio("revenue", "n_orders"))
    return (out.withColumn("net_revenue", money(F.col("revenue") - F.col("refunds")))
            .withColumn("return_rate", safe_ratio("returned_units", "units")))
