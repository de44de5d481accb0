"""Sales over time: monthly trend, weekly per-store trend, year-over-year
growth per store, and gaps in the sales calendar.

Gap filling generates the period axis from the aggregated bounds with
``sequence`` + ``explode``; the bounds enter per-store axes as scalar
subqueries, so no cross join is planned.  The period aggregate is
checkpointed before it is used for both the bounds and the values, so the
sale lines are deduplicated and aggregated once per job.  Windows run over
the aggregated periods only (one row per period, or per store and period).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import money, month_start, safe_ratio, week_start
from shopflow.operators import measures as M
from shopflow.session import cut_lineage


def _with_trend_columns(df: DataFrame, keys: list[str], period: str, window: int) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(period)
    prev = F.lag("revenue").over(w)
    return (df.withColumn("growth", safe_ratio(F.col("revenue") - prev, prev))
            .withColumn("running_revenue",
                        money(F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0))))
            .withColumn("moving_avg_revenue",
                        F.avg(F.col("revenue").cast("double")).over(w.rowsBetween(1 - window, 0))))


def _zero_fill(df: DataFrame) -> DataFrame:
    return (df.withColumn("n_orders", F.coalesce("n_orders", F.lit(0).cast("bigint")))
            .withColumn("units", F.coalesce("units", F.lit(0).cast("bigint")))
            .withColumn("revenue", F.coalesce("revenue", F.lit(0).cast("decimal(38,4)"))))


GRAINS = ("day", "week", "month", "quarter", "year")
_STEP = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH",
         "quarter": "INTERVAL 3 MONTHS", "year": "INTERVAL 1 YEAR"}


def period_start(ts, grain: str):
    """First day of the ``grain`` period (weeks start on Monday)."""
    if grain == "day":
        return F.to_date(ts)
    if grain == "week":
        return week_start(ts)
    if grain == "month":
        return month_start(ts)
    if grain == "quarter":
        return F.to_date(F.date_trunc("quarter", ts))
    if grain == "year":
        return F.trunc(F.to_date(ts), "year")
    raise ValueError(f"grain must be one of {GRAINS}")


def period_trend(sales: DataFrame, grain: str = "month", by: tuple[str, ...] = (), window: int = 3) -> DataFrame:
    """Orders, units and revenue per group and period, with growth against
    the previous period, running total and a ``window``-period moving
    average.  Every period from the first to the last sale overall is
    present for every group, periods without sales with zeros."""
    by = list(by)
    agg = cut_lineage(sales.select(*by, period_start(F.col("sale_ts"), grain).alias("period"),
                                   "order_id", "quantity", "net_amount")
                      .groupBy(*by, "period").agg(M.n_orders(), M.units(), M.revenue()))
    step = F.expr(_STEP[grain])
    if by:
        lo, hi = agg.agg(F.min("period")).scalar(), agg.agg(F.max("period")).scalar()
        axis = agg.select(*by).distinct().select(*by, F.explode(F.sequence(lo, hi, step)).alias("period"))
    else:
        axis = (agg.agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
                .select(F.explode(F.sequence("lo", "hi", step)).alias("period")))
    filled = _zero_fill(axis.join(agg, [*by, "period"], "left"))
    return _with_trend_columns(filled, by, "period", window).select(
        *by, "period", "n_orders", "units", "revenue", "growth", "running_revenue", "moving_avg_revenue")


def sales_trend(sales: DataFrame, window: int = 3) -> DataFrame:
    """Monthly orders, units and revenue with growth, running total and
    three-month moving average, every month between the first and last
    sale included."""
    return period_trend(sales, "month", (), window)


def sales_trend_weekly_store(sales: DataFrame, window: int = 4) -> DataFrame:
    """Weekly (Monday) revenue per store over the common week axis."""
    return period_trend(sales, "week", ("store_id",), window).withColumnRenamed("period", "week_start")


def yoy_growth_store(sales: DataFrame) -> DataFrame:
    """Each store's monthly revenue against the same month a year before.

    The previous year is 0 when the store sold nothing then and NULL when
    that month precedes the first month of sales overall.
    """
    monthly = cut_lineage(sales.select("store_id", month_start("sale_ts").alias("period"), "net_amount")
                          .groupBy("store_id", "period").agg(M.revenue()))
    first_month = monthly.agg(F.min("period")).scalar()
    prev = monthly.select("store_id", F.add_months("period", 12).alias("period"),
                          F.col("revenue").alias("prev_revenue"))
    out = monthly.join(prev, ["store_id", "period"], "left")
    prev_year = (F.when(F.add_months("period", -12) < first_month, F.lit(None).cast("decimal(38,4)"))
                 .otherwise(F.coalesce("prev_revenue", F.lit(0).cast("decimal(38,4)"))))
    return (out.withColumn("prev_year_revenue", prev_year)
            .withColumn("yoy_growth", safe_ratio(F.col("revenue") - F.col("prev_year_revenue"),
                                                 F.col("prev_year_revenue")))
            .select("store_id", "period", "revenue", "prev_year_revenue", "yoy_growth"))


def calendar_gap_check(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Days between the first and last sale without sales or calendar row."""
    days = cut_lineage(sales.select(F.to_date("sale_ts").alias("day")).distinct()
                       .withColumn("has_sales", F.lit(True)))
    axis = (days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
            .select(F.explode(F.sequence("lo", "hi")).alias("day")))
    cal = dim_date.select(F.col("full_date").alias("day")).distinct().withColumn("in_calendar", F.lit(True))
    out = (axis.join(days, "day", "left").join(cal, "day", "left")
           .select("day", F.coalesce("has_sales", F.lit(False)).alias("has_sales"),
                   F.coalesce("in_calendar", F.lit(False)).alias("in_calendar")))
    return out.where(~F.col("has_sales") | ~F.col("in_calendar"))
