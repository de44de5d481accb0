"""Report jobs: chart points, daily KPI comparison, email summaries, and
the daily report and visualization runs that persist them.

Outputs of the persisting runs go below ``dataset_dir(spark, root, job)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import kpis as K
from shopflow.operators import reporting as RP
from shopflow.operators import returns as R
from shopflow.operators import trends as T
from shopflow.plans.analytics import categories, returns, sales
from shopflow.session import cut_lineage, dataset_dir
from shopflow.sources.tables import read_table


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    """The four charts read the current lines four times, so the lines are
    deduplicated once and checkpointed."""
    s = cut_lineage(sales(spark, root))
    return RP.chart_series(T.sales_trend(s), s,
                           R.returns_analysis(s, returns(spark, root), categories(spark, root)))


def daily_report(spark: SparkSession, root: str) -> DataFrame:
    return RP.daily_report(cut_lineage(K.daily_kpis(sales(spark, root), returns(spark, root))))


def report_summaries(spark: SparkSession, root: str) -> DataFrame:
    return RP.report_summaries(K.daily_kpis(sales(spark, root), returns(spark, root)))


def chart_data_run(spark: SparkSession, root: str) -> DataFrame:
    """Compute every chart's points and store one table per chart, replacing
    the previous tables; return all points."""
    out = dataset_dir(spark, root, "charts")
    points = chart_series(spark, root)
    for chart in ("monthly_revenue", "top_customers", "top_products", "return_rate_by_category"):
        (points.where(F.col("chart") == chart).drop("chart")
         .write.mode("overwrite").parquet(f"{out}/{chart}"))
    tables = [spark.read.parquet(f"{out}/{c}").select(F.lit(c).alias("chart"), "position", "label", "value")
              for c in ("monthly_revenue", "top_customers", "top_products", "return_rate_by_category")]
    result = tables[0]
    for t in tables[1:]:
        result = result.unionByName(t)
    return result


def write_daily_report(kpis: DataFrame, report_day, out: str, first_day=None) -> DataFrame:
    """Write the report rows and the email of ``report_day`` into the
    ``day=<date>`` partitions of the report and outbox tables (replacing an
    earlier run for that day) and return the day's report rows.  ``first_day``
    is the first with any data: it has no day before to compare with."""
    day = F.lit(report_day).cast("date")
    start = F.date_sub(day, 1)
    if first_day is not None:
        start = F.greatest(start, F.least(day, F.lit(first_day).cast("date")))
    rows = RP.daily_report(kpis, start=start, end=day).where(F.col("day") == day)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(f"{out}/report"))
    summary = RP.report_summaries(RP.fill_calendar(kpis, start=day, end=day))
    (summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(f"{out}/outbox"))
    return (kpis.sparkSession.read.parquet(f"{out}/report").where(F.col("day") == day)
            .select("day", "metric", "value", "previous_value", "growth"))


def daily_report_run(spark: SparkSession, root: str, report_day: dt.date | str | None = None) -> DataFrame:
    """The daily report job: KPIs of the report day (by default the latest
    sale day) beside the day before, written with the day's email."""
    s = sales(spark, root)
    first_sale, last_sale = s.agg(F.min(F.to_date("sale_ts")), F.max(F.to_date("sale_ts"))).first()
    first_return = read_table(spark, root, "fact_returns").agg(F.min(F.to_date("return_ts"))).first()[0]
    report_day = report_day or last_sale
    day = F.lit(report_day).cast("date")
    window_sales = s.where(F.to_date("sale_ts").between(F.date_sub(day, 1), day))
    rets = returns(spark, root).where(F.to_date("return_ts").between(F.date_sub(day, 1), day))
    kpis = K.daily_kpis(window_sales, rets)
    first = min((d for d in (first_sale, first_return) if d), default=None)
    return write_daily_report(kpis, report_day, dataset_dir(spark, root, "daily_report"), first)
