"""Market basket analysis over orders: product pairs with support and lift,
frequent product sets and association rules.

A basket is the set of distinct products on an order's current lines.
Pairs are counted directly.  Larger sets are mined with Spark MLlib's
parallel FP-growth, which partitions the work by item rather than by order; a basket holds each product at most once, so
even an order with a very large share of all lines yields a bounded set.
Supports, confidences and lifts are then computed with DataFrame joins
over the mined sets.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import cut_lineage


def baskets(sales: DataFrame) -> DataFrame:
    """``order_id`` and its sorted array of distinct products, checkpointed:
    mining passes over the baskets several times."""
    b = (sales.select("order_id", "product_id").distinct()
         .groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("items")))
    return cut_lineage(b)


def mine_itemsets(basket_df: DataFrame, min_count: int, partitions: int | None = None) -> DataFrame:
    """Every product set contained in at least ``min_count`` baskets:
    ``items`` (ascending) and ``n_orders``."""
    n = basket_df.count()
    if n == 0:
        return basket_df.sparkSession.createDataFrame([], "items array<bigint>, n_orders bigint")
    # minSupport is turned back into ceil(minSupport * n) baskets; aiming half a
    # basket below the wanted count keeps float rounding on the right side.
    fp = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n, minConfidence=1.0)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    model = fp.fit(basket_df)
    return model.freqItemsets.select(F.array_sort("items").alias("items"),
                                     F.col("freq").alias("n_orders"))


def frequent_itemsets(sales: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Product sets in at least max(2, ceil(min_support * orders)) baskets."""
    b = baskets(sales)
    n = b.count()
    min_count = max(2, math.ceil(min_support * n))
    return (mine_itemsets(b, min_count)
            .select("items", F.size("items").cast("int").alias("size"), "n_orders",
                    (F.col("n_orders") / F.lit(n)).alias("support")))


def association_rules(itemsets: DataFrame, min_confidence: float = 0.1) -> DataFrame:
    """Rules ``antecedent -> consequent`` from every frequent set of two or
    more products, one per product of the set taken as consequent.

    Every subset of a frequent set is frequent, so antecedent and single
    product supports come from joins with the mined sets themselves."""
    multi = itemsets.where(F.col("size") >= 2)
    rules = multi.select(F.explode("items").alias("consequent"), "items", "n_orders", "support")
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("n_orders").alias("ante_orders"))
    single = itemsets.where(F.col("size") == 1).select(F.col("items")[0].alias("consequent"),
                                                       F.col("support").alias("cons_support"))
    out = (rules.join(ante, "antecedent").join(single, "consequent")
           .withColumn("confidence", F.col("n_orders") / F.col("ante_orders")))
    return (out.where(F.col("confidence") >= min_confidence)
            .select("antecedent", "consequent", "support", "confidence",
                    (F.col("confidence") / F.col("cons_support")).alias("lift")))


def market_basket_pairs(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` baskets with
    support and lift.

    Products in fewer baskets cannot be in such a pair and go first.  Pairs
    are counted where their basket is read, so only partial counts travel."""
    lines = cut_lineage(sales.select("order_id", "product_id").distinct())
    n = lines.select("order_id").distinct().count()
    single = cut_lineage(lines.where("product_id is not null").groupBy("product_id").agg(F.count("*").alias("c"))
                         .where(F.col("c") >= min_orders))
    items = (lines.join(single.select("product_id"), "product_id").groupBy("order_id")
             .agg(F.array_sort(F.collect_list("product_id")).alias("items")))
    pairs = (items.select("items", F.posexplode("items").alias("at", "product_a"))
             .select("product_a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("pair_orders"))
             .where(F.col("pair_orders") >= min_orders))
    a = single.select(F.col("product_id").alias("product_a"), F.col("c").alias("count_a"))
    b = single.select(F.col("product_id").alias("product_b"), F.col("c").alias("count_b"))
    return (pairs.join(a, "product_a").join(b, "product_b")
            .select("product_a", "product_b", "pair_orders",
                    (F.col("pair_orders") / F.lit(n)).alias("support"),
                    ((F.col("pair_orders") / F.lit(n))
                     / ((F.col("count_a") / F.lit(n)) * (F.col("count_b") / F.lit(n)))).alias("lift")))
