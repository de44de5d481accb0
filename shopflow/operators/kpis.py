"""Headline KPIs: per day, per store and day, by region, by category and
month, by weekday and hour, by channel, and by basket size.

Each operator takes the cleaned inputs (current sale lines, unique returns)
and aggregates before joining anything, so the shuffles carry partial
aggregates rather than sale lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import channel_key, money, month_start, safe_ratio
from shopflow.operators import measures as M


def _kpis(sales: DataFrame, returns: DataFrame, keys: list[str]) -> DataFrame:
    # Lines are first summed per order (and customer), so the two distinct
    # counts expand order rows rather than sale lines.
    per_order = (sales.withColumn("day", F.to_date("sale_ts"))
                 .groupBy(*keys, "day", "order_id", "customer_id")
                 .agg(F.sum("quantity").alias("quantity"), F.sum("net_amount").alias("net_amount")))
    s = per_order.groupBy(*keys, "day").agg(*M.sales_aggs(with_customers=True))
    r = (returns.withColumn("day", F.to_date("return_ts"))
         .groupBy(*keys, "day").agg(*M.return_aggs()))
    joined = s.join(r, [*keys, "day"], "full_outer")
    out = M.fill_sales_returns(joined, with_customers=True)
    return out.select(*keys, "day", "n_orders", "n_customers", "units", "revenue",
                      "avg_order_value", "returned_units", "refunds", "net_revenue",
                      "return_rate")


def daily_kpis(sales: DataFrame, returns: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per group (``by`` columns present on both feeds, e.g.
    ``store_id``) and day with a sale line or a return.

    Sales count on the date of ``sale_ts``, returns on the date of
    ``return_ts``.
    """
    return _kpis(sales, returns, list(by))


def store_daily_kpis(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """``daily_kpis`` per store; a return counts for the store it came back to."""
    return daily_kpis(sales, returns, ("store_id",))


def sales_rollup_region(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders, units and revenue rolled up store -> country -> region -> total.

    Lines are first reduced to one row per store and order, so the rollup's
    expansion works on orders, not lines.  A NULL region or country is its
    own group; subtotal rows are told apart by ``grouping_id``.
    """
    per_order = (sales.groupBy("store_id", "order_id")
                 .agg(F.sum("quantity").alias("q"), F.sum("net_amount").alias("net")))
    enriched = per_order.join(stores.select("store_id", "region", "country"), "store_id", "left")
    rolled = (enriched.rollup("region", "country", "store_id")
              .agg(F.grouping_id().alias("gid"),
                   F.countDistinct("order_id").alias("n_orders"),
                   F.sum("q").cast("bigint").alias("units"),
                   money(F.sum("net")).alias("revenue")))
    level = (F.when(F.col("gid") == 0, "store").when(F.col("gid") == 1, "country")
             .when(F.col("gid") == 3, "region").otherwise("total"))
    return rolled.select(level.alias("level"), "region", "country", "store_id",
                         "n_orders", "units", "revenue")


def category_month_cube(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Units and revenue for every (category, month) with subtotals.

    The cube runs over the (category, month) aggregate, never over lines.
    """
    base = (sales.select("product_id", "quantity", "net_amount", month_start("sale_ts").alias("period"))
            .join(categories, "product_id", "left")
            .groupBy("category", "period")
            .agg(F.sum("quantity").alias("u"), F.sum("net_amount").alias("r")))
    return (base.cube("category", "period")
            .agg((F.grouping("category") == 1).alias("all_categories"),
                 (F.grouping("period") == 1).alias("all_months"),
                 F.sum("u").cast("bigint").alias("units"),
                 money(F.sum("r")).alias("revenue"))
            .select("category", "period", "all_categories", "all_months", "units", "revenue"))


def weekday_hour_heatmap(sales: DataFrame) -> DataFrame:
    """Orders and revenue in each of the 168 (ISO weekday, hour) cells."""
    agg = (sales.select((F.weekday("sale_ts") + 1).alias("day_of_week"),
                        F.hour("sale_ts").alias("hour"), "order_id", "net_amount")
           .groupBy("day_of_week", "hour").agg(M.n_orders(), M.revenue()))
    spark = sales.sparkSession
    cells = spark.range(7 * 24).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("day_of_week"),
        (F.col("id") % 24).cast("int").alias("hour"))
    return (cells.join(agg, ["day_of_week", "hour"], "left")
            .select("day_of_week", "hour",
                    F.coalesce("n_orders", F.lit(0).cast("bigint")).alias("n_orders"),
                    F.coalesce("revenue", F.lit(0).cast("decimal(38,4)")).alias("revenue")))


def channel_mix_monthly(sales: DataFrame) -> DataFrame:
    """Monthly revenue per normalised channel and its share of the month."""
    agg = (sales.select(month_start("sale_ts").alias("period"),
                        channel_key("channel").alias("channel_key"), "order_id", "net_amount")
           .groupBy("period", "channel_key").agg(M.n_orders(), M.revenue()))
    month_total = F.sum("revenue").over(Window.partitionBy("period"))
    return agg.withColumn("share", safe_ratio(F.col("revenue"), month_total))


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Orders and their value by number of lines per order."""
    orders = (sales.groupBy("order_id")
              .agg(F.count(F.lit(1)).cast("int").alias("lines_per_order"),
                   F.sum("net_amount").alias("net")))
    return (orders.groupBy("lines_per_order")
            .agg(F.count(F.lit(1)).alias("n_orders"), money(F.sum("net")).alias("revenue"))
            .withColumn("avg_order_value", safe_ratio("revenue", "n_orders")))
