"""The live fetch job: from lists of URLs to landed files, run log and completion marker."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import file_name
from shopflow.session import ship_package
from shopflow.sources import fetch as FE
from shopflow.sources.landing import filesystem
from shopflow.sources.live_fetch import place_files, read_sources
from shopflow.sources.run_tables import read_by_run, write_by_run

COMPLETED = "run_id string, successful long, failed long, total long"


def live_fetch(manifest: DataFrame, out: str, timeout: float = 30.0, threads: int = 8) -> DataFrame:
    """Read all sources of one or more runs and store them below ``out``.

    ``manifest`` has a row per source: run_id, run_ts (start of the run),
    source_order, url, and optionally location, the address to read the source
    from where that is not its url.  Each source is read once.  Written are

    * ``landing/run_id=<id>/<file_name>``  the files, byte for byte
    * ``fetched/``    one row per source, which is also what is returned
    * ``log/``        start, destination, each outcome, and totals of every run
    * ``completed/``  a marker for each run that came to its end

    A source that cannot be read stops no other.  Any other error ends all
    runs: it is logged as ``fatal`` and raised again, and they have no marker.
    """
    spark = manifest.sparkSession
    ship_package(spark)
    landing, staging = f"{out}/landing", f"{out}/staging/{uuid.uuid4().hex}"
    location = F.coalesce("location", "url") if "location" in manifest.columns else F.col("url")
    sources = manifest.select("run_id", "run_ts", F.col("source_order").cast("int").alias("source_order"), "url",
                              location.alias("location"))
    runs = sources.groupBy("run_id").agg(F.min("run_ts").alias("run_ts"))
    schema = spark.createDataFrame([], COMPLETED).schema
    try:
        write_by_run(spark.createDataFrame([], schema), f"{out}/completed", runs=runs)
        read = read_sources(sources, staging, timeout, threads)
        outcomes = FE.with_landing_status(sources.join(read, ["run_id", "source_order"]).select(
            "run_id", "run_ts", "source_order", "url", file_name("url").alias("file_name"),
            F.col("error").isNull().alias("ok"), "n_bytes", "sha256", "error", "elapsed_ms", "staged"))
        write_by_run(outcomes.select("source_order", *[c for c in outcomes.columns if c != "source_order"]),
                     f"{out}/fetched")
        fetched = read_by_run(spark, f"{out}/fetched", outcomes.schema, runs)
        place_files(fetched.where("status = 'landed'"), landing).write.format("noop").mode("overwrite").save()
        write_by_run(FE.extraction_log(fetched, landing), f"{out}/log")
        files, folder = filesystem(staging)
        files.delete_dir(folder)
    except Exception as error:
        write_by_run(FE.fatal_log(runs, error, landing), f"{out}/log")
        raise
    totals = fetched.groupBy("run_id").agg(
        F.count_if(F.col("error").isNull()).alias("successful"), F.count_if(F.col("error").isNotNull()).alias("failed"),
        F.count(F.lit(1)).alias("total"))
    write_by_run(totals, f"{out}/completed")
    return fetched.drop("staged")
