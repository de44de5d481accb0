"""Exact global ranks and running sums without a single-partition window.

A window with no ``partitionBy`` sorts every row in one task.  For tables
that grow with the data (customers, products) this module instead:

1. cuts the sort key into at most ``buckets`` ranges at approximate
   quantiles (one small array, computed as a scalar subquery);
2. totals each range (one row per range) and turns those totals into the
   count and sum of everything in earlier ranges;
3. ranks rows inside their range with a window partitioned by range.

Rank and running sum = earlier ranges + position inside the range, which is
exact because equal keys always fall in the same range.  Every step is a
partitioned Spark operation; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_of(key: Column, bounds: Column) -> Column:
    """Number of distinct range boundaries below ``key``: a step function of
    the key, so equal keys share a bucket and buckets follow key order.
    (Position of the key in the sorted union of boundaries and key.)"""
    k = key.cast("double")
    merged = F.sort_array(F.array_union(bounds, F.array(k)))
    return F.array_position(merged, k) - 1


def ordered_prefix(df: DataFrame, key: Column, tiebreak: list[Column] | None = None,
                   sums: dict[str, Column] | None = None, buckets: int = 256,
                   rank_col: str = "_rank") -> DataFrame:
    """Add the 1-based position of each row in ``key`` order (ties broken by
    ``tiebreak``, which must make the order total) as ``rank_col``, and for
    every ``name -> expr`` in ``sums`` the sum of ``expr`` over all rows
    strictly before it as ``name``.
    """
    tiebreak = tiebreak or []
    sums = sums or {}
    fracs = [i / buckets for i in range(1, buckets)]
    base = df.withColumn("_key", key)
    for name, expr in sums.items():
        base = base.withColumn(f"_w_{name}", expr)
    bounds = F.coalesce(
        base.agg(F.percentile_approx(F.col("_key").cast("double"), fracs, 10000)).scalar(),
        F.array().cast("array<double>"))
    bucketed = base.withColumn("_bucket", _bucket_of(F.col("_key"), bounds))

    totals = bucketed.groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_w_{n}").alias(f"_t_{n}") for n in sums])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.sum(f"_t_{n}").over(before).alias(f"_off_{n}") for n in sums])

    inner = Window.partitionBy("_bucket").orderBy("_key", *tiebreak)
    inner_before = inner.rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.withColumn("_pos", F.row_number().over(inner))
    for n in sums:
        ranked = ranked.withColumn(f"_in_{n}", F.sum(f"_w_{n}").over(inner_before))
    out = ranked.join(offsets, "_bucket", "left").withColumn(rank_col, F.col("_off_n") + F.col("_pos"))
    for n in sums:
        zero = F.lit(0).cast(bucketed.schema[f"_w_{n}"].dataType)
        out = out.withColumn(n, F.coalesce(F.col(f"_off_{n}"), zero) + F.coalesce(F.col(f"_in_{n}"), zero))
    drop = ["_key", "_bucket", "_pos", "_off_n"] + [f"_w_{n}" for n in sums] + \
        [f"_in_{n}" for n in sums] + [f"_off_{n}" for n in sums]
    return out.drop(*drop)


def count_below(df: DataFrame, value: str, out_col: str, buckets: int = 256) -> DataFrame:
    """Add ``out_col`` = number of rows of ``df`` whose ``value`` is strictly
    smaller.  Equal values are first collapsed to one row with their count,
    so a value shared by a large share of rows is one row in the ranking."""
    distinct = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = ordered_prefix(distinct, F.col(value), sums={out_col: F.col("_cnt")}, buckets=buckets)
    return df.join(ranked.select(value, out_col), value, "left")


def count_above(df: DataFrame, value: str, out_col: str, buckets: int = 256) -> DataFrame:
    """Add ``out_col`` = number of rows of ``df`` whose ``value`` is strictly
    larger (the mirror of :func:`count_below`)."""
    distinct = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = ordered_prefix(distinct, -F.col(value), sums={out_col: F.col("_cnt")}, buckets=buckets)
    return df.join(ranked.select(value, out_col), value, "left")
