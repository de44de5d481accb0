"""Fetch jobs over a folder holding the ``fetch_results`` log.

Jobs that persist something write below their own
``dataset_dir(spark, root, job)`` (the fetch run below ``fetch``):

* ``snapshots/``   the attempts of every run, partitioned by ``run_id``
* ``routes/ok``, ``routes/failed``   successes and failures, separately
* ``landing/run_id=<id>/<file>``     landed bodies, byte for byte
* ``log/``         run log events, partitioned by ``run_id``
* ``completed/``   one completion marker row per finished run

Writing a run again replaces that run's partition and leaves every other run
untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import dataset_dir, ship_package
from shopflow.sources import fetch as FE
from shopflow.sources.landing import land_bodies
from shopflow.sources.run_tables import read_by_run, write_by_run
from shopflow.sources.tables import read_table


def _attempts(spark: SparkSession, root: str) -> DataFrame:
    return FE.attempts(read_table(spark, root, "fetch_results"))


def store_snapshot(results: DataFrame, out: str, run_ts) -> DataFrame:
    """Store the fetch results of one run (for example the output of
    ``transport.fetch_sources``) under its ``run_id`` partition of ``out``;
    writing the same run again replaces that partition only."""
    stamped = FE.with_run(results, run_ts)
    write_by_run(stamped, out)
    return stamped


def source_manifest(spark: SparkSession, root: str) -> DataFrame:
    return FE.source_manifest(_attempts(spark, root))


def source_file_name(spark: SparkSession, root: str) -> DataFrame:
    return FE.source_file_name(_attempts(spark, root))


def classify_fetch_errors(spark: SparkSession, root: str) -> DataFrame:
    return FE.classify_fetch_errors(_attempts(spark, root))


def fetch_summary(spark: SparkSession, root: str) -> DataFrame:
    return FE.fetch_summary(_attempts(spark, root))


def fetch_latency_by_host(spark: SparkSession, root: str) -> DataFrame:
    return FE.fetch_latency_by_host(read_table(spark, root, "fetch_results"))


def route_fetch_results(spark: SparkSession, root: str) -> DataFrame:
    """Write successes and failures as two outputs; return both, read back."""
    out = dataset_dir(spark, root, "fetch")
    attempts = _attempts(spark, root)
    stored = []
    for route, rows in zip(("ok", "failed"), FE.split_routes(attempts)):
        write_by_run(rows, f"{out}/routes/{route}", runs=attempts.select("run_id"))
        stored.append(read_by_run(spark, f"{out}/routes/{route}", rows.schema)
                      .select("run_id", "source_order", "url", "status_code", "route", "body"))
    return stored[0].unionByName(stored[1])


def snapshot_partition(spark: SparkSession, root: str) -> DataFrame:
    """Store every run's attempts under its ``run_id`` partition."""
    out = f"{dataset_dir(spark, root, 'fetch')}/snapshots"
    rows = FE.snapshot_rows(_attempts(spark, root))
    write_by_run(rows, out)
    return read_by_run(spark, out, rows.schema)


def land_raw(spark: SparkSession, root: str) -> DataFrame:
    """Land every winning body under ``run_id=<id>/<file_name>`` and report
    the outcome of every successful attempt."""
    ship_package(spark)
    att = _attempts(spark, root)
    landing = f"{dataset_dir(spark, root, 'land_raw')}/landing"
    land_bodies(FE.landing_status(att).where(F.col("status") == "landed"), landing) \
        .write.format("noop").mode("overwrite").save()
    return FE.land_raw_report(FE.landing_outcomes(att))


def extraction_log(spark: SparkSession, root: str) -> DataFrame:
    """Write the run log partitioned by ``run_id`` and return it."""
    out = dataset_dir(spark, root, "extraction_log")
    log = FE.extraction_log(FE.landing_outcomes(_attempts(spark, root)), f"{out}/landing")
    write_by_run(log, f"{out}/log")
    return read_by_run(spark, f"{out}/log", log.schema)


def fetch_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole fetch job for every run in the log: land the winning
    bodies, write the run log, then mark each finished run complete.

    Returns one row per counted attempt with its landing status and the
    run's success and failure counts.
    """
    return run_fetch(spark, root, dataset_dir(spark, root, "fetch"))


def run_fetch(spark: SparkSession, root: str, out: str) -> DataFrame:
    """``fetch_run`` writing below ``out``."""
    ship_package(spark)
    att = _attempts(spark, root)
    land_bodies(FE.landing_status(att).where(F.col("status") == "landed"), f"{out}/landing") \
        .write.format("noop").mode("overwrite").save()
    status = FE.landing_outcomes(att)
    write_by_run(FE.extraction_log(status, f"{out}/landing"), f"{out}/log")
    summary = FE.fetch_summary(att)
    write_by_run(summary, f"{out}/completed")
    return (status.join(summary, "run_id")
            .select("run_id", "source_order", "url", "file_name", "status", "n_bytes", "sha256",
                    "successful", "failed"))
