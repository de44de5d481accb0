"""Streaming jobs over a folder of feed tables.

Each job reads its feed as a stream (the table file of the folder, or any
folder of Parquet files that arrive over time), keeps its checkpoint and
outputs below ``dataset_dir(spark, root, "streams")/<job>`` and returns the
job's result table once everything available has been processed.  Running
a job again resumes from its checkpoint; with no new input nothing
changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopflow.plans.migrate_jobs import read_migrated
from shopflow.session import dataset_dir, ship_package
from shopflow.sources.run_tables import read_by_run
from shopflow.sources.tables import read_table
from shopflow.streaming import feeds as FD
from shopflow.streaming.migrate_stream import migrate_updater


def _feed(spark: SparkSession, root: str, table: str, source: str | None,
          files_per_trigger: int | None) -> DataFrame:
    schema = read_table(spark, root, table).schema
    if source is None:
        # A pattern, as a stream takes a plain path only if it is a folder; the table may be a file or a folder.
        return FD.read_feed(spark, f"{root.rstrip('/')}/{table}.parque[t]", schema)
    return FD.read_feed(spark, source, schema, files_per_trigger=files_per_trigger)


def _dir(spark: SparkSession, root: str, job: str, out: str | None) -> str:
    return out or f"{dataset_dir(spark, root, 'streams')}/{job}"


def stream_sales_dedup(spark: SparkSession, root: str, source: str | None = None,
                       out: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    d = _dir(spark, root, "sales_dedup", out)
    return FD.stream_sales_dedup(_feed(spark, root, "fact_sales", source, files_per_trigger),
                                 f"{d}/unique", f"{d}/checkpoint_unique")


def stream_late_sales(spark: SparkSession, root: str, source: str | None = None,
                      out: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    d = _dir(spark, root, "late_sales", out)
    return FD.stream_late_sales(_feed(spark, root, "fact_sales", source, files_per_trigger),
                                f"{d}/unique", f"{d}/checkpoint_unique")


def stream_store_daily_revenue(spark: SparkSession, root: str, source: str | None = None,
                               out: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    d = _dir(spark, root, "store_daily_revenue", out)
    FD.run_until_drained(_feed(spark, root, "fact_sales", source, files_per_trigger), f"{d}/checkpoint",
                         batch_fn=FD.store_daily_revenue_updater(f"{d}/lines", f"{d}/result"))
    return FD.read_periods(spark, f"{d}/result", ["store_id", "sale_date", "n_orders", "units", "revenue"], "sale_date")


def stream_channel_mix(spark: SparkSession, root: str, source: str | None = None,
                       out: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Each channel's share of its month, kept current from the sales feed."""
    d = _dir(spark, root, "channel_mix", out)
    FD.run_until_drained(_feed(spark, root, "fact_sales", source, files_per_trigger), f"{d}/checkpoint",
                         batch_fn=FD.channel_mix_updater(f"{d}/lines", f"{d}/result"))
    return FD.read_periods(spark, f"{d}/result", ["period", "channel_key", "n_orders", "revenue", "share"], "channel_key")


def stream_returns_daily(spark: SparkSession, root: str, source: str | None = None,
                         out: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    d = _dir(spark, root, "returns_daily", out)
    FD.run_until_drained(_feed(spark, root, "fact_returns", source, files_per_trigger), f"{d}/checkpoint",
                         batch_fn=FD.returns_daily_updater(f"{d}/returns", f"{d}/result"))
    return FD.read_periods(spark, f"{d}/result", ["return_date", "n_returns", "returned_units", "refunds"], "return_date")


def incremental_report(spark: SparkSession, root: str, sales_source: str | None = None,
                       returns_source: str | None = None, out: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Daily KPIs kept current from the sales and the returns feeds."""
    d = _dir(spark, root, "daily_kpis", out)
    sales_t, returns_t, result = f"{d}/sales", f"{d}/returns", f"{d}/kpis"
    FD.run_until_drained(_feed(spark, root, "fact_sales", sales_source, files_per_trigger),
                         f"{d}/checkpoint_sales",
                         batch_fn=FD.daily_kpis_updater("sales", sales_t, result))
    FD.run_until_drained(_feed(spark, root, "fact_returns", returns_source, files_per_trigger),
                         f"{d}/checkpoint_returns",
                         batch_fn=FD.daily_kpis_updater("returns", returns_t, result))
    FD.refresh_daily_kpis(spark, sales_t, returns_t, result)
    return FD.read_periods(spark, result, [
        "day", "n_orders", "n_customers", "units", "revenue", "avg_order_value", "returned_units",
        "refunds", "net_revenue", "return_rate"], "n_orders")


def incremental_migrate(spark: SparkSession, root: str, source: str | None = None,
                        out: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Migrate the star CSVs of fetch runs as their log rows arrive; return
    the migrated fact_sales records."""
    ship_package(spark)
    d = _dir(spark, root, "migrate", out)
    FD.run_until_drained(_feed(spark, root, "fetch_results", source, files_per_trigger),
                         f"{d}/checkpoint", batch_fn=migrate_updater(f"{d}/snapshots", f"{d}/tables"))
    return read_migrated(spark, d, "fact_sales")


def migrated_run_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily report of every completely migrated run, triggered by the
    migration's completion markers: migrate, then let the marker stream
    report on the runs completed since the last call."""
    from shopflow.plans.migrate_jobs import run_migration
    from shopflow.streaming.run_reports import MARKER_SCHEMA, REPORT_SCHEMA, run_report_updater

    d = _dir(spark, root, "run_reports", out)
    mig = f"{d}/migrate"
    run_migration(spark, root, mig, f"{d}/completions")
    markers = spark.readStream.schema(MARKER_SCHEMA).parquet(f"{d}/completions")
    FD.run_until_drained(markers, f"{d}/checkpoint", batch_fn=run_report_updater(mig, f"{d}/report"))
    return read_by_run(spark, f"{d}/report", StructType.fromDDL(REPORT_SCHEMA))
