"""Incremental migration of new fetch runs as their log rows arrive.

Each micro-batch of the fetch log is folded into the run snapshots (rows of
a run already stored are read back, so a run split over batches or rerun in
the same second is judged on all its rows), and the runs it touched are
migrated again.  All writes replace the touched runs' partitions, so
replaying a batch after a stop adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shopflow.functions.columns import run_id
from shopflow.session import cut_lineage
from shopflow.sources import fetch as FE
from shopflow.sources import migrate as MG
from shopflow.sources.run_tables import part_of, read_by_run, write_by_run
from shopflow.sources.star_csv import STAR_CSV_SCHEMAS, parse_star_files

FETCH_COLUMNS = ["run_ts", "source_order", "url", "status_code", "body", "transport_error", "elapsed_ms"]


def migrate_updater(snapshots: str, tables: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch step: merge the batch into ``snapshots`` and migrate the
    touched runs into ``tables/<table>`` and ``tables/_rejects``."""
    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*FETCH_COLUMNS).withColumn("run_id", run_id("run_ts"))
        runs = cut_lineage(rows.select("run_id").distinct())
        if runs.isEmpty():
            return
        rows = rows.unionByName(read_by_run(spark, snapshots, rows.select("run_id", *FETCH_COLUMNS).schema, runs))
        att = cut_lineage(FE.attempts(rows.drop("run_id")))
        write_by_run(FE.snapshot_rows(att), snapshots)
        parsed = cut_lineage(parse_star_files(MG.landed_star_files(FE.landing_status(att))))
        typed = MG.typed_once(parsed)
        for table in STAR_CSV_SCHEMAS:
            write_by_run(MG.valid_rows(typed[table], table), f"{tables}/{table}", runs, part_of())
        write_by_run(MG.rejected_rows(typed), f"{tables}/_rejects", runs, part_of())
    return process
