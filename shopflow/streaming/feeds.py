"""Structured Streaming jobs over the sales, returns and fetch feeds.

Feeds are folders of Parquet files that arrive in load order.  Every job
keeps its progress in a checkpoint folder and runs with
``trigger(availableNow=True)``: it processes whatever has arrived, in
micro-batches, and stops; run it again later (or after a crash) and it
resumes from the checkpoint.

Two patterns are used:

* row-level streams (deduplication, late-row detection) append the rows of
  each micro-batch that the stored table does not have yet; only the months
  of its load times are read back.  Files may arrive in any order, however
  late, and a micro-batch replayed after a failure adds nothing twice;
* stateful reports (revenue per store and day, channel mix, daily returns,
  daily KPIs, incremental migration) use ``foreachBatch``: each micro-batch is
  merged into a curated table, and only the days, months or runs it touched
  are read back, recomputed and overwritten.  The days that a batch touches are
  noted before the merge and stay noted until their results are current, so a
  job stopped at any point makes up for it when it runs again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflow.functions.columns import money
from shopflow.operators import kpis as K
from shopflow.operators import measures as M
from shopflow.plans.curation import merge_returns_batch, merge_sales_batch
from shopflow.session import cut_lineage
from shopflow.sources.curated import distinct_values, path_exists, write_partitions

SALES_KPI_INPUT = ("order_id bigint, customer_id bigint, sale_ts timestamp_ntz, quantity int, "
                   "net_amount decimal(14,4)")
RETURNS_KPI_INPUT = "return_ts timestamp_ntz, returned_quantity int, refund_amount decimal(14,4)"
LATE_HOURS = 48


def read_feed(spark: SparkSession, source: str, schema: StructType,
              files_per_trigger: int | None = None) -> DataFrame:
    """A feed folder, or all files and folders that match a path pattern, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def run_until_drained(df: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None]) -> None:
    """Process everything available, then stop."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.foreachBatch(batch_fn).start()
    query.awaitTermination()


def read_unique_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows stored by ``unique_rows_updater``, none if nothing has arrived yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def unique_rows_updater(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch step: append the distinct rows of the batch that are not
    stored yet.  Equal rows have equal load times, so only the load months of
    the batch are compared (rows without a load time are kept under 1970)."""
    def process(batch: DataFrame, epoch_id: int) -> None:
        month = F.coalesce(F.trunc("loaded_at", "month"), F.lit("1970-01-01").cast("date"))
        batch = batch.withColumn("load_month", month).persist()
        try:
            months = batch.select("load_month").distinct()
            stored = (read_unique_rows(batch.sparkSession, path, batch.schema)
                      .join(months, "load_month", "left_semi").select(*batch.columns))
            batch.distinct().subtract(stored).write.mode("append").partitionBy("load_month").parquet(path)
        finally:
            batch.unpersist()
    return process


def stream_sales_dedup(feed: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Pass every distinct feed row on once; exact repeats are dropped and a
    corrected version (other ``loaded_at``) is its own row."""
    run_until_drained(feed, checkpoint, unique_rows_updater(table))
    return read_unique_rows(feed.sparkSession, table, feed.schema)


def stream_late_sales(feed: DataFrame, table: str, checkpoint: str, late_hours: int = LATE_HOURS) -> DataFrame:
    """Rows delivered more than ``late_hours`` after the sale, once each."""
    delay = F.timestamp_diff("MICROSECOND", F.col("sale_ts"), F.col("loaded_at")) / F.lit(3_600_000_000.0)
    late = stream_sales_dedup(feed.where(delay > late_hours), table, checkpoint)
    return late.select("order_id", "line_no", "loaded_at", "sale_ts", "store_id", delay.alias("delay_hours"))


def _note_touched_days(rows: DataFrame, ts_col: str, noted: str) -> None:
    """Note the days (``d``) of ``rows``: those that are about to be merged, and the stored versions of their keys.

    This comes before anything is merged: afterwards, the stored versions may
    already be the new ones, and only the note names the days of the old ones."""
    days = rows.select(F.to_date(ts_col).alias("d")).where(F.col("d").isNotNull())
    days.distinct().coalesce(1).write.mode("append").parquet(noted)


def _months(days: DataFrame, name: str) -> DataFrame:
    return days.select(F.trunc("d", "month").alias(name)).distinct()


def _rows_of_periods(spark: SparkSession, table: str, days: DataFrame, month_col: str,
                     ts_col: str | None = None) -> DataFrame:
    """Stored rows of the months that ``days`` fall in, or with ``ts_col`` of these days alone; other month
    partitions are pruned."""
    rows = spark.read.parquet(table).where(F.col(month_col).isin(distinct_values(_months(days, month_col), month_col)))
    # A row per day of the calendar at most, so the days are sent to the rows.
    return rows.join(F.broadcast(days), F.to_date(ts_col) == F.col("d"), "left_semi") if ts_col else rows


def _replace_periods(result: DataFrame, periods: DataFrame, path: str, period: str) -> None:
    """Overwrite the partitions of all ``periods``; one that has no result any more gets a row without values."""
    write_partitions(periods.join(result, period, "left").select(*result.columns), path, period, cluster=True)


def read_periods(spark: SparkSession, path: str, columns: list[str], present: str) -> DataFrame:
    """Stored results; ``present`` is a column that every real row has."""
    return spark.read.parquet(path).where(F.col(present).isNotNull()).select(*columns)


#: From the session and the touched days: bring the results of these days up to date.
Refresh = Callable[[SparkSession, DataFrame], None]


def refresh_noted_days(spark: SparkSession, notes: list[str], refresh: Refresh) -> None:
    """Refresh the results of all days in ``notes``, each day once, and then empty the notes."""
    notes = [path for path in notes if path_exists(spark, path)]
    if not notes:
        return
    days = cut_lineage(spark.read.schema("d date").parquet(*notes).distinct())
    if days.isEmpty():
        return
    refresh(spark, days)
    for path in notes:
        spark.createDataFrame([], days.schema).write.mode("overwrite").parquet(path)


def _updater(table: str, ts_col: str, merge: Callable[..., None], noted: str,
             refresh: Refresh | None) -> Callable[[DataFrame, int], None]:
    """foreachBatch step: merge the batch into ``table``, then refresh the results of every day it touched.
    Without ``refresh`` these days stay noted, for a later ``refresh_noted_days``."""
    def process(batch: DataFrame, epoch_id: int) -> None:
        merge(batch.sparkSession, table, batch, before=lambda rows: _note_touched_days(rows, ts_col, noted))
        if refresh:
            refresh_noted_days(batch.sparkSession, [noted], refresh)
    return process


def sales_updater(table: str, noted: str, refresh: Refresh | None = None) -> Callable[[DataFrame, int], None]:
    return _updater(table, "sale_ts", merge_sales_batch, noted, refresh)


def returns_updater(table: str, noted: str, refresh: Refresh | None = None) -> Callable[[DataFrame, int], None]:
    return _updater(table, "return_ts", merge_returns_batch, noted, refresh)


def store_daily_revenue_updater(sales_table: str, result: str) -> Callable[[DataFrame, int], None]:
    """Keep per-store daily revenue current; results are partitioned by month."""
    def refresh(spark: SparkSession, days: DataFrame) -> None:
        agg = (_rows_of_periods(spark, sales_table, days, "sale_month").withColumn("sale_date", F.to_date("sale_ts"))
               .groupBy("sale_month", "store_id", "sale_date").agg(M.n_orders(), M.units(), M.revenue()))
        _replace_periods(agg, _months(days, "sale_month"), result, "sale_month")
    return sales_updater(sales_table, f"{result}_touched", refresh)


def channel_mix_updater(sales_table: str, result: str) -> Callable[[DataFrame, int], None]:
    """Keep every channel's share of a month current; results are partitioned by month."""
    def refresh(spark: SparkSession, days: DataFrame) -> None:
        mix = K.channel_mix_monthly(_rows_of_periods(spark, sales_table, days, "sale_month"))
        _replace_periods(mix, _months(days, "period"), result, "period")
    return sales_updater(sales_table, f"{result}_touched", refresh)


def returns_daily_updater(returns_table: str, result: str) -> Callable[[DataFrame, int], None]:
    """Keep the daily totals of unique returns current; results are partitioned by month."""
    def refresh(spark: SparkSession, days: DataFrame) -> None:
        agg = (_rows_of_periods(spark, returns_table, days, "return_month")
               .withColumn("return_date", F.to_date("return_ts")).groupBy("return_month", "return_date")
               .agg(F.countDistinct("return_id").alias("n_returns"),
                    F.sum("returned_quantity").cast("bigint").alias("returned_units"),
                    money(F.sum("refund_amount")).alias("refunds")))
        _replace_periods(agg, _months(days, "return_month"), result, "return_month")
    return returns_updater(returns_table, f"{result}_touched", refresh)


def daily_kpis_updater(kind: str, table: str, result: str) -> Callable[[DataFrame, int], None]:
    """For the sales (``kind='sales'``) or the returns feed: merge its batches into ``table``, and note the days
    whose KPIs they change for ``refresh_daily_kpis``."""
    updater = sales_updater if kind == "sales" else returns_updater
    return updater(table, f"{result}_touched_{kind}")


def refresh_daily_kpis(spark: SparkSession, sales_table: str, returns_table: str, result: str) -> None:
    """Recompute the daily KPIs of the days that batches of either feed
    touched, from the current sale lines and unique returns.  A day mostly has
    rows in both feeds, so this waits until both are merged.  Results are
    partitioned by day, so all other days keep their files."""
    def refresh(spark: SparkSession, days: DataFrame) -> None:
        sales = (_rows_of_periods(spark, sales_table, days, "sale_month", "sale_ts")
                 if path_exists(spark, sales_table) else spark.createDataFrame([], SALES_KPI_INPUT))
        rets = (_rows_of_periods(spark, returns_table, days, "return_month", "return_ts")
                if path_exists(spark, returns_table) else spark.createDataFrame([], RETURNS_KPI_INPUT))
        _replace_periods(K.daily_kpis(sales, rets), days.select(F.col("d").alias("day")), result, "day")

    refresh_noted_days(spark, [f"{result}_touched_{kind}" for kind in ("sales", "returns")], refresh)
