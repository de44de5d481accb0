"""The orchestrated run from fetched exports to the delivered daily report.

1. land the fetched bodies of every run and log the runs (fetch job);
2. migrate every run's star CSVs to Parquet (migration job), which marks the
   runs whose six tables migrated;
3. once a run is complete, build the daily report of its latest sale day
   from that run's migrated sales and returns, and write the report rows
   and the email to the report and outbox tables.

Each step only reads what the previous one wrote, so the run can be
resumed at any step, and every write replaces its own partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import kpis as K
from shopflow.operators.current import latest_per_key
from shopflow.plans import fetch_jobs, migrate_jobs
from shopflow.plans.reports import write_daily_report
from shopflow.session import dataset_dir
from shopflow.sources import migrate as MG


def migrated_star(spark: SparkSession, out: str, run: str) -> tuple[DataFrame, DataFrame]:
    """Sales and returns of one migrated run, shaped for the KPI operators
    (one row per line and per return, the last record of the file winning)."""
    runs = spark.range(1).select(F.lit(run).alias("run_id"))
    sales = migrate_jobs.read_migrated(spark, out, "fact_sales", runs)
    sales = latest_per_key(sales, ["order_id", "line_no"], "record_no").withColumn(
        "sale_ts", F.col("sale_date").cast("timestamp_ntz"))
    rets = migrate_jobs.read_migrated(spark, out, "fact_returns", runs)
    rets = latest_per_key(rets, ["return_id"], "record_no").withColumn(
        "return_ts", F.col("return_date").cast("timestamp_ntz"))
    return sales, rets


def fetch_to_report(spark: SparkSession, root: str) -> DataFrame:
    """Fetch, migrate, then report on the latest completely migrated run.
    Returns that run's report rows (empty when no run is complete)."""
    base = dataset_dir(spark, root, "fetch_to_report")
    fetch_jobs.run_fetch(spark, root, f"{base}/fetch").write.format("noop").mode("overwrite").save()
    meta = migrate_jobs.run_migration(spark, root, f"{base}/migrate")
    latest = MG.complete_runs(meta).agg(F.max("run_id")).first()[0]
    columns = "run_id string, day date, metric string, value double, previous_value double, growth double"
    if latest is None:
        return spark.createDataFrame([], columns)
    sales, rets = migrated_star(spark, f"{base}/migrate", latest)
    first_day, report_day = sales.agg(F.min("sale_date"), F.max("sale_date")).first()
    if report_day is None:
        return spark.createDataFrame([], columns)
    first_return = rets.agg(F.min("return_date")).first()[0]
    report = write_daily_report(K.daily_kpis(sales, rets), report_day, f"{base}/delivered/run_id={latest}",
                                min(first_day, first_return or first_day))
    return report.select(F.lit(latest).alias("run_id"), "*")
