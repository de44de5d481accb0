"""Report tables for people: chart points, day-over-day KPI comparison and
email-ready daily summaries.

All of them start from small aggregates (monthly trend, daily KPIs, top-k
lists), so their windows and unpivots work on one row per period, never on
sale lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KPI_METRICS = ("n_orders", "n_customers", "units", "revenue", "avg_order_value",
               "returned_units", "refunds", "net_revenue", "return_rate")
KPI_COUNTS = ("n_orders", "n_customers", "units", "returned_units")
KPI_MONEY = ("revenue", "refunds", "net_revenue")


def _points(df: DataFrame, chart: str, order: list, label, value) -> DataFrame:
    w = Window.orderBy(*order)
    return df.select(F.lit(chart).alias("chart"), F.row_number().over(w).cast("int").alias("position"),
                     label.alias("label"), value.cast("double").alias("value"))


def top_revenue(sales: DataFrame, key: str, top_n: int) -> DataFrame:
    """The ``top_n`` non-NULL ``key`` values by revenue, ties by ascending id.
    Planned as a take-ordered top-k: each partition keeps its own top rows."""
    agg = sales.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("net_amount").alias("revenue"))
    return agg.orderBy(F.col("revenue").desc(), F.col(key)).limit(top_n)


def chart_series(trend: DataFrame, sales: DataFrame, returns_by_category: DataFrame,
                 top_n: int = 10) -> DataFrame:
    """Points of the monthly revenue, top customer, top product and return
    rate by category charts in one table (``chart, position, label, value``)."""
    monthly = _points(trend, "monthly_revenue", [F.col("period")],
                      F.date_format("period", "yyyy-MM"), F.col("revenue"))
    customers = _points(top_revenue(sales, "customer_id", top_n), "top_customers",
                        [F.col("revenue").desc(), F.col("customer_id")],
                        F.col("customer_id").cast("string"), F.col("revenue"))
    products = _points(top_revenue(sales, "product_id", top_n), "top_products",
                       [F.col("revenue").desc(), F.col("product_id")],
                       F.col("product_id").cast("string"), F.col("revenue"))
    rates = _points(returns_by_category, "return_rate_by_category",
                    [F.col("category").asc_nulls_last()],
                    F.coalesce(F.col("category"), F.lit("unknown")), F.col("return_rate"))
    return reduce(DataFrame.unionByName, [monthly, customers, products, rates])


def _date_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("date")


def fill_calendar(kpis: DataFrame, start=None, end=None, by: tuple[str, ...] = ()) -> DataFrame:
    """Daily KPIs on every calendar day between the first and last day (or
    the given bounds), for every group of ``by``; days without activity get
    zero counts and sums and NULL ratios."""
    by = list(by)
    lo = _date_col(start) if start is not None else kpis.agg(F.min("day")).scalar()
    hi = _date_col(end) if end is not None else kpis.agg(F.max("day")).scalar()
    if by:
        axis = kpis.select(*by).distinct().select(*by, F.explode(F.sequence(lo, hi)).alias("day"))
    else:
        axis = kpis.sparkSession.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    filled = axis.join(kpis, [*by, "day"], "left")
    for c in KPI_COUNTS:
        filled = filled.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    for c in KPI_MONEY:
        filled = filled.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("decimal(38,4)")))
    return filled


def daily_report(kpis: DataFrame, start=None, end=None, by: tuple[str, ...] = ()) -> DataFrame:
    """Each KPI of each calendar day (per group of ``by``) beside the
    previous day's value, with day-over-day growth (NULL without a previous
    value or when it is 0)."""
    by = list(by)
    filled = fill_calendar(kpis, start, end, by)
    stacked = filled.select(*by, "day", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in KPI_METRICS])))
    w = Window.partitionBy(*by, "metric").orderBy("day")
    prev = F.lag("value").over(w)
    prev_day = F.lag("day").over(w)
    prev = F.when(prev_day == F.date_sub("day", 1), prev)
    return (stacked.withColumn("previous_value", prev)
            .withColumn("growth", F.when(F.col("previous_value") != 0,
                                         (F.col("value") - F.col("previous_value")) / F.col("previous_value")))
            .select(*by, "day", "metric", "value", "previous_value", "growth"))


def _money_text(c) -> F.Column:
    return F.coalesce(F.round(F.col(c).cast("decimal(38,4)"), 2).cast("string"), F.lit("n/a"))


def report_summaries(kpis: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Subject and plain-text body of the daily sales email for every day
    (and group of ``by``, such as each store, named in the subject).

    Money is rounded half up to cents and the return rate to a tenth of a
    percent; both are rounded from exact decimals, not from doubles."""
    aov = F.col("revenue").cast("decimal(38,4)") / F.col("n_orders").cast("decimal(20,0)")
    aov = F.when(F.col("n_orders") > 0, F.round(aov, 2).cast("string")).otherwise("n/a")
    rate = (F.col("returned_units").cast("decimal(20,0)") * 100) / F.col("units").cast("decimal(20,0)")
    rate = F.when(F.col("units") != 0, F.concat(F.round(rate, 1).cast("string"), F.lit("%"))).otherwise("n/a")

    def count_text(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("n/a"))

    body = F.concat_ws(
        "\n",
        F.concat(F.lit("Sales report for "), F.date_format("day", "yyyy-MM-dd")),
        F.concat(F.lit("Orders: "), count_text("n_orders")),
        F.concat(F.lit("Customers: "), count_text("n_customers")),
        F.concat(F.lit("Units sold: "), count_text("units")),
        F.concat(F.lit("Revenue: "), _money_text("revenue")),
        F.concat(F.lit("Average order value: "), aov),
        F.concat(F.lit("Returned units: "), count_text("returned_units")),
        F.concat(F.lit("Refunds: "), _money_text("refunds")),
        F.concat(F.lit("Net revenue: "), _money_text("net_revenue")),
        F.concat(F.lit("Return rate: "), rate))
    subject = F.concat(F.lit("Daily sales report "), F.date_format("day", "yyyy-MM-dd"))
    for c in by:
        subject = F.concat(subject, F.lit(f" {c} "), F.coalesce(F.col(c).cast("string"), F.lit("n/a")))
    return kpis.select(*by, "day", subject.alias("subject"), body.alias("body"))
