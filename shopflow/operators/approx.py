"""Approximate and sampled views of the current sale lines.

* distinct buying customers per month with HyperLogLog++
  (``approx_count_distinct``), which merges fixed-size sketches instead of
  shuffling customer ids;
* order value quantiles per store with ``percentile_approx`` (a bounded
  Greenwald-Khanna summary per store, whatever the store's size);
* products on at least a given share of lines: counted exactly, since a
  partially aggregated count per product is as cheap as a sketch here and
  has no error;
* a stratified Bernoulli sample: every line is kept with the same
  probability, decided by a hash of its key and the seed, so the sample is
  reproducible and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import month_start
from shopflow.session import cut_lineage


def approx_distinct_customers_monthly(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (sales.select(month_start("sale_ts").alias("period"), "customer_id")
            .groupBy("period")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")))


def approx_order_value_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order value per store; each is an
    actual order value whose rank is within n / accuracy of the exact one."""
    orders = sales.groupBy("store_id", "order_id").agg(F.sum("net_amount").cast("double").alias("value"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("n_orders"), q.alias("q"))
            .select("store_id", "n_orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_products(sales: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Products on at least ``min_share`` of all current lines, with their
    line counts."""
    counts = cut_lineage(sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines")))
    total = counts.agg(F.sum("est_lines")).scalar()
    return counts.where(F.col("est_lines") >= total * F.lit(min_share))


def bernoulli_keep(keys: list[str], fraction: float, seed: int):
    """True for a pseudo-random ``fraction`` of rows, fixed by key and seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return u < fraction


def sample_sales_by_store(sales: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each current line independently with probability ``fraction``, so
    every store is represented in proportion to its lines."""
    return (sales.where(bernoulli_keep(["order_id", "line_no"], fraction, seed))
            .select("order_id", "line_no", "store_id", "product_id", "customer_id", "sale_ts",
                    "quantity", "net_amount"))
