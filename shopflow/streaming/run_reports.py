"""Reports triggered by completed migrations.

The migration writes one marker row per run whose six star tables
migrated.  This stream watches that marker table; every micro-batch of
newly completed runs gets, for each run, the daily report of its latest
sale day computed from that run's migrated sales and returns.  All runs of
a batch are handled in one distributed plan (KPIs grouped by run), and the
report rows replace the runs' partitions, so a replayed batch changes
nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators import kpis as K
from shopflow.operators import reporting as RP
from shopflow.operators.current import latest_per_key
from shopflow.plans.migrate_jobs import read_migrated
from shopflow.sources.run_tables import write_by_run

MARKER_SCHEMA = "run_id string, complete boolean"
REPORT_SCHEMA = "run_id string, day date, metric string, value double, previous_value double, growth double"


def run_report_updater(migrated: str, result: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch step: daily report of the latest sale day of every run
    in the batch, from the sales and returns tables below ``migrated``."""
    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        runs = batch.select("run_id").distinct()
        sales = read_migrated(spark, migrated, "fact_sales", runs)
        sales = latest_per_key(sales, ["run_id", "order_id", "line_no"], "record_no").withColumn(
            "sale_ts", F.col("sale_date").cast("timestamp_ntz"))
        rets = read_migrated(spark, migrated, "fact_returns", runs)
        rets = latest_per_key(rets, ["run_id", "return_id"], "record_no").withColumn(
            "return_ts", F.col("return_date").cast("timestamp_ntz"))
        kpis = K.daily_kpis(sales, rets, ("run_id",))
        last_sale = F.max(F.when(F.col("n_orders") > 0, F.col("day"))).over(Window.partitionBy("run_id"))
        kpis = kpis.withColumn("_report_day", last_sale).where(
            F.col("day").between(F.date_sub("_report_day", 1), F.col("_report_day")))
        report = RP.daily_report(kpis.drop("_report_day"), by=("run_id",))
        days = kpis.select("run_id", "_report_day").distinct()
        rows = (report.join(days, "run_id").where(F.col("day") == F.col("_report_day"))
                .select("run_id", "day", "metric", "value", "previous_value", "growth"))
        write_by_run(rows, result)
    return process
