"""Product and store analyses: per-product insights, ABC classes, top
products per store, store rank in region, gross margin and price checks.

Sale lines are aggregated per product (or per store and product) before any
dimension join; costs are applied per product since ``unit_cost`` is a
product attribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import category_key, money, safe_ratio
from shopflow.functions.ranking import ordered_prefix
from shopflow.operators import measures as M
from shopflow.session import cut_lineage


def product_insights(sales: DataFrame, products: DataFrame, top_n: int | None = None) -> DataFrame:
    """Units, revenue, share of category revenue and rank in category for
    every product sold; unknown products form the NULL category.  With
    ``top_n``, only products ranked ``top_n`` or better in their category."""
    agg = sales.groupBy("product_id").agg(M.units(), M.revenue())
    attrs = products.select("product_id", "product_name", category_key("category").alias("category"))
    cat = Window.partitionBy("category")
    rank = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id"))
    out = (agg.join(attrs, "product_id", "left")
           .withColumn("category_share", safe_ratio(F.col("revenue"), F.sum("revenue").over(cat)))
           .withColumn("category_rank", F.row_number().over(rank).cast("int"))
           .select("product_id", "product_name", "category", "units", "revenue",
                   "category_share", "category_rank"))
    return out if top_n is None else out.where(F.col("category_rank") <= top_n)


def product_abc_class(sales: DataFrame) -> DataFrame:
    """A/B/C class by the share of revenue of all better-ranked products
    (A below 80 %, B below 95 %, else C)."""
    agg = cut_lineage(sales.groupBy("product_id").agg(M.revenue()))
    total = agg.agg(F.sum("revenue")).scalar()
    ranked = ordered_prefix(agg, -F.col("revenue"), tiebreak=[F.col("product_id")],
                            sums={"_prior": F.col("revenue")}, rank_col="revenue_rank")
    prior_share = safe_ratio(F.col("_prior"), total)
    return ranked.select(
        "product_id", "revenue", F.col("revenue_rank").cast("int").alias("revenue_rank"),
        safe_ratio(F.col("_prior") + F.col("revenue"), total).alias("cumulative_share"),
        F.when(prior_share < 0.80, "A").when(prior_share < 0.95, "B").otherwise("C").alias("class"))


def top_products_per_store(sales: DataFrame, top_n: int = 5) -> DataFrame:
    """The ``top_n`` products by revenue in every store (ties by product id).

    The rank filter becomes a per-partition group limit before the shuffle.
    """
    agg = sales.groupBy("store_id", "product_id").agg(M.units(), M.revenue())
    w = Window.partitionBy("store_id").orderBy(F.col("revenue").desc(), F.col("product_id"))
    return (agg.withColumn("product_rank", F.row_number().over(w).cast("int"))
            .where(F.col("product_rank") <= top_n)
            .select("store_id", "product_rank", "product_id", "units", "revenue"))


def store_rank_in_region(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank and revenue share of every selling store within its region."""
    agg = sales.groupBy("store_id").agg(M.revenue())
    joined = agg.join(stores.select("store_id", "region"), "store_id", "left")
    w = Window.partitionBy("region").orderBy(F.col("revenue").desc(), F.col("store_id"))
    return joined.select(
        "store_id", "region", "revenue",
        F.row_number().over(w).cast("int").alias("region_rank"),
        safe_ratio(F.col("revenue"), F.sum("revenue").over(Window.partitionBy("region"))).alias("region_share"))


def gross_margin_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost of goods and margin per category.  Lines without a known
    unit cost are counted in ``lines_without_cost`` and left out of the money
    columns."""
    per_product = sales.groupBy("product_id").agg(
        F.sum("quantity").alias("q"), F.sum("net_amount").alias("net"), F.count(F.lit(1)).alias("n"))
    attrs = products.select("product_id", category_key("category").alias("category"), "unit_cost")
    joined = per_product.join(attrs, "product_id", "left")
    costed = F.col("unit_cost").isNotNull()
    zero = F.lit(0).cast("decimal(38,4)")
    out = joined.groupBy("category").agg(
        F.coalesce(money(F.sum(F.when(costed, F.col("net")))), zero).alias("revenue"),
        F.coalesce(money(F.sum(F.when(costed, F.col("q") * F.col("unit_cost")))), zero).alias("cost"),
        F.sum(F.when(~costed, F.col("n")).otherwise(0)).cast("bigint").alias("lines_without_cost"))
    return (out.withColumn("margin", money(F.col("revenue") - F.col("cost")))
            .withColumn("margin_pct", safe_ratio("margin", "revenue"))
            .select("category", "revenue", "cost", "margin", "margin_pct", "lines_without_cost"))


def price_deviation_check(sales: DataFrame, products: DataFrame, factor: int = 3) -> DataFrame:
    """Lines whose unit price is more than ``factor`` times above or below
    the product's list price."""
    lines = sales.where(F.col("unit_price") > 0).select("order_id", "line_no", "product_id", "unit_price")
    prices = products.where(F.col("list_price") > 0).select("product_id", "list_price")
    joined = lines.join(prices, "product_id")
    high = F.col("unit_price") > F.col("list_price") * factor
    low = F.col("unit_price") * factor < F.col("list_price")
    return (joined.where(high | low)
            .select("order_id", "line_no", "product_id", "unit_price", "list_price",
                    (F.col("unit_price").cast("double") / F.col("list_price").cast("double")).alias("ratio"),
                    F.when(high, "high").otherwise("low").alias("direction")))
