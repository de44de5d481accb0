"""Sales as they were known or valid at the time: segments at the sale,
restated days, and what changed from one month to the next.

None of these joins a table to itself: rows carry their place on both time
axes into one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import money, month_start, norm_text
from shopflow.operators.current import SALE_KEY
from shopflow.session import cut_lineage


def segment_revenue_at_sale(sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Monthly customers, orders and revenue by the customer segment valid when each sale happened.

    A sale before a customer's first version takes that first version.  Lines
    are summed per order before they meet the versions, and sales without a
    customer do not take part in the join, so neither makes a hot key.
    """
    versions = Window.partitionBy("customer_id").orderBy("updated_at")
    valid = (dim_customer.where(F.col("customer_id").isNotNull()).dropDuplicates(["customer_id", "updated_at"])
             .select(F.col("customer_id").alias("who"), norm_text("segment").alias("segment"),
                     F.when(F.row_number().over(versions) > 1, F.col("updated_at")).alias("since"),
                     F.lead("updated_at").over(versions).alias("until")))
    orders = sales.groupBy("customer_id", "order_id", "sale_ts").agg(F.sum("net_amount").alias("revenue"))
    known = orders.where(F.col("customer_id").isNotNull())
    at_sale = known.join(valid, (F.col("customer_id") == F.col("who"))
                         & (F.col("since").isNull() | (F.col("sale_ts") >= F.col("since")))
                         & (F.col("until").isNull() | (F.col("sale_ts") < F.col("until"))), "left").drop("who")
    guests = orders.where(F.col("customer_id").isNull()).withColumn("segment", F.lit(None).cast("string"))
    columns = ["customer_id", "order_id", "sale_ts", "revenue", "segment"]
    key = F.when(F.col("segment") != "", F.col("segment")).otherwise("unknown")
    return (at_sale.select(*columns).unionByName(guests.select(*columns))
            .groupBy(month_start("sale_ts").alias("period"), key.alias("segment_key"))
            .agg(F.count_distinct("customer_id").alias("n_customers"), F.count_distinct("order_id").alias("n_orders"),
                 money(F.sum("revenue")).alias("revenue")))


def report_restatements(fact_sales: DataFrame) -> DataFrame:
    """Each day's sales as known at its end and as known now, with what late and corrected rows changed.

    Both versions of a line are found in one pass over the delivered rows.
    """
    day = F.to_date("sale_ts")
    version = F.struct(day.alias("day"), F.col("net_amount").alias("amount"))
    in_time = F.col("loaded_at") < F.date_add(day, 1).cast("timestamp_ntz")
    lines = fact_sales.groupBy(*SALE_KEY).agg(
        F.max_by(version, "loaded_at").alias("current"),
        F.max_by(version, F.when(in_time, F.col("loaded_at"))).alias("reported"))

    def amount(kind: str, given: Column | None = None) -> Column:
        chosen = F.col("kind") == kind if given is None else (F.col("kind") == kind) & given
        return F.coalesce(F.sum(F.when(chosen, F.col("version.amount"))), F.lit(0))

    versions = lines.select("order_id", F.col("reported").isNull().alias("late"), F.explode(F.array(
        F.struct(F.lit("current").alias("kind"), F.col("current").alias("version")),
        F.struct(F.lit("reported").alias("kind"), F.col("reported").alias("version")))).alias("v")).select(
        "order_id", "late", "v.*").where(F.col("version").isNotNull())
    orders = versions.groupBy(F.col("version.day").alias("day"), "order_id").agg(
        F.max((F.col("kind") == "reported").cast("int")).alias("was_reported"),
        F.max((F.col("kind") == "current").cast("int")).alias("is_current"),
        amount("reported").alias("reported"), amount("current").alias("current"),
        amount("current", F.col("late")).alias("late"))
    days = orders.groupBy("day").agg(
        F.sum("was_reported").alias("reported_orders"), F.sum("is_current").alias("current_orders"),
        *[money(F.sum(c)).alias(f"{c}_revenue") for c in ("reported", "current", "late")])
    change = F.col("current_revenue") - F.col("reported_revenue")
    return days.select(
        "day", "reported_orders", "current_orders", "reported_revenue", "current_revenue", "late_revenue",
        money(change - F.col("late_revenue")).alias("corrected_revenue"),
        F.when(F.col("reported_revenue") != 0, change.cast("double") / F.col("reported_revenue").cast("double"))
        .alias("change_share"))


def revenue_change_drivers(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Each category's revenue change against the month before, split into volume, price and assortment.

    A product sold in both months changes revenue by its volume (at last
    month's price) and its price; one sold in only one of them by the
    assortment.  The effects add up to the change.
    """
    monthly = cut_lineage(sales.groupBy("product_id", month_start("sale_ts").alias("period")).agg(
        F.sum("quantity").alias("u"), F.sum("net_amount").alias("r")))
    first, last = monthly.agg(F.min("period"), F.max("period")).first()
    # Every product's month counts for itself, and as the month before the next.
    zero = F.lit(0).cast("decimal(38,4)")
    pairs = monthly.select("product_id", F.explode(F.array(
        F.struct("period", F.col("u").alias("u"), money("r").alias("r"), F.lit(0).cast("long").alias("u0"), zero.alias("r0")),
        F.struct(F.add_months("period", 1).alias("period"), F.lit(0).cast("long").alias("u"), zero.alias("r"),
                 F.col("u").alias("u0"), money("r").alias("r0")))).alias("m")).select("product_id", "m.*")
    products = (pairs.where((F.col("period") > F.lit(first)) & (F.col("period") <= F.lit(last)))
                .groupBy("product_id", "period").agg(*[F.sum(c).alias(c) for c in ("u", "r", "u0", "r0")]))
    both = (F.col("u") > 0) & (F.col("u0") > 0)
    r, r0 = F.col("r").cast("double"), F.col("r0").cast("double")
    as_before = F.try_divide(F.col("u") * r0, F.col("u0"))
    effects = products.select(
        "product_id", "period", (F.col("r") - F.col("r0")).alias("change"),
        F.when(both, as_before - r0).otherwise(0.0).alias("volume"), F.when(both, r - as_before).otherwise(0.0).alias("price"),
        F.when(both, 0.0).otherwise(r - r0).alias("assortment"))
    return (effects.join(categories, "product_id", "left")
            .groupBy("period", F.coalesce("category", F.lit("unknown")).alias("category_key"))
            .agg(money(F.sum("change")).alias("revenue_change"),
                 *[F.sum(c).alias(f"{c}_effect") for c in ("volume", "price", "assortment")]))
