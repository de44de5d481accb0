"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import cut_lineage


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(
        F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
        F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("e")).select("e.u", "e.v")


def _with_least(links: DataFrame) -> DataFrame:
    """Each (u, v) with m, the least of u and everything that u is linked to.

    The minima are written before the join, so that both of its sides are
    shuffled and adaptive execution can split a node with very many links.
    """
    least = cut_lineage(links.groupBy("u").agg(F.min("v").alias("w"))
                        .select("u", F.least("u", "w").alias("m")))
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns a, b) with the smallest node it is linked to.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), until every node
    hangs on its component's smallest node; a step never makes more links
    than it reads.  Returns one row (node, component) per linked node.
    NULL ends and links of a node to itself carry nothing and are ignored.
    """
    edges = cut_lineage(links.where("a <> b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        large = (_with_least(_both_ways(edges)).where("v > u")
                 .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())
        small = _with_least(large.select(F.col("a").alias("u"), F.col("b").alias("v")))
        after = cut_lineage(
            small.select(F.explode(F.array(F.struct(F.col("u").alias("a"), F.col("m").alias("b")),
                                           F.struct(F.col("v").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a <> b").distinct())
        # Stars are reached when no node has two links upwards and no centre has a link of its own.
        centres = after.select(F.col("b").alias("a")).distinct()
        done = (after.groupBy("a").count().where("count > 1").isEmpty()
                and after.join(centres, "a", "left_semi").isEmpty())
        edges = after
        if done:
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
