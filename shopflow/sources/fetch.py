"""Fetch runs: the sources a run requested, their outcomes, landing of the
successful bodies, the run log and per-run totals.

A fetch run requests an ordered list of URLs; each request ends in a status
code and body, or in a transport failure.  The log of all runs is a table of
attempts (``run_ts, source_order, url, status_code, body, transport_error,
elapsed_ms``).  Runs are identified by ``run_id``, their start time to the
second; two runs in the same second are a rerun and only the later one
counts.

Everything here is a DataFrame transformation of that table.  Only landing
writes files, from the executors (see :mod:`shopflow.sources.landing`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import LOG_TIME_FORMAT, file_name, is_success, run_id, url_host

INVALID_NAMES = ("", ".", "..")


def attempts(fetch_results: DataFrame) -> DataFrame:
    """Distinct attempts of the counted runs, with ``run_id`` and what is known
    of each body: ``has_body``, ``n_bytes`` and ``sha256``.

    A run whose id is shared with a later ``run_ts`` was replaced by that
    rerun and is dropped.  Rows that share ``run_ts`` and ``source_order`` are
    copies.  Bodies are described where they are read, so results that do not
    return them do not shuffle them.
    """
    body = F.coalesce("body", F.lit(b"").cast("binary"))
    rows = fetch_results.withColumns({
        "run_id": run_id("run_ts"), "has_body": F.col("body").isNotNull(),
        "n_bytes": F.length(body).cast("bigint"), "sha256": F.sha2(body, 256)})
    latest = rows.groupBy("run_id").agg(F.max("run_ts").alias("run_ts"))
    return rows.dropDuplicates(["run_ts", "source_order"]).join(latest, ["run_id", "run_ts"], "left_semi")


def source_manifest(att: DataFrame) -> DataFrame:
    """The sources of every run in request order."""
    return att.select("run_id", "source_order", "url")


def manifest_of(df: DataFrame, url_col: str = "url", order_col: str = "source_order") -> DataFrame:
    """A fetch manifest (``source_order``, ``url``) from any table of URLs
    with an explicit request-order column."""
    return df.select(F.col(order_col).cast("int").alias("source_order"), F.col(url_col).alias("url"))


def with_run(results: DataFrame, run_ts) -> DataFrame:
    """Fetch results of one run stamped with its start time and run id."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    return results.withColumn("run_ts", ts).withColumn("run_id", run_id(ts))


def source_file_name(att: DataFrame) -> DataFrame:
    """Landing file name of every requested URL, byte for byte."""
    return att.select("run_id", "source_order", "url", file_name("url").alias("file_name"))


def _error_text() -> F.Column:
    te = F.col("transport_error")
    http_by_status = F.col("status_code").isNotNull() & ~is_success()
    http_by_transport = te.startswith("timeout:") | te.startswith("connect:") | te.startswith("protocol:")
    status_text = F.concat(F.lit("HTTP error: server answered status "), F.col("status_code").cast("string"))
    return (F.when(is_success(), F.lit(None))
            .when(http_by_status, status_text)
            .when(F.coalesce(http_by_transport, F.lit(False)), F.concat(F.lit("HTTP error: "), te))
            .otherwise(F.concat(F.lit("Unexpected error: "),
                                F.coalesce(te, F.lit("no response and no failure recorded")))))


def classify_fetch_errors(att: DataFrame) -> DataFrame:
    """Success flag, error class ('http' or 'unexpected') and error text.

    Non-2xx answers (redirects included) and network failures (timeout,
    connect, protocol) are HTTP errors; client-side failures are unexpected.
    """
    err = _error_text()
    cls = (F.when(is_success(), F.lit(None))
           .when(err.startswith("HTTP error: "), F.lit("http")).otherwise(F.lit("unexpected")))
    return att.select("run_id", "source_order", "status_code", is_success().alias("ok"),
                      cls.alias("error_class"), err.alias("error"),
                      (F.col("has_body") & is_success()).alias("has_body"))


def route_fetch_results(att: DataFrame) -> DataFrame:
    """Every attempt with its route, 'ok' (body kept) or 'failed' (no body)."""
    ok = is_success()
    return att.select("run_id", "source_order", "url", "status_code",
                      F.when(ok, "ok").otherwise("failed").alias("route"),
                      F.when(ok, F.col("body")).alias("body"))


def split_routes(att: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The successes and the failures as two DataFrames."""
    routed = route_fetch_results(att)
    return routed.where(F.col("route") == "ok"), routed.where(F.col("route") == "failed")


def snapshot_rows(att: DataFrame) -> DataFrame:
    """The counted attempts with all stored columns and ``run_id``."""
    return att.select("run_id", "run_ts", "source_order", "url", "status_code", "body",
                      "transport_error", "elapsed_ms")


def landing_outcomes(att: DataFrame) -> DataFrame:
    """Outcome of every counted attempt for landing.

    'failed' for failed fetches; for successes 'invalid_name' when the name
    is empty, '.' or '..'; otherwise the highest ``source_order`` among the
    run's successes with the same name is 'landed' and the others are
    'superseded'.  ``n_bytes`` and ``sha256`` describe the body of a success.
    """
    ok = is_success()
    described = att.select(
        "run_id", "run_ts", "source_order", "url", file_name("url").alias("file_name"), ok.alias("ok"),
        F.when(ok, F.col("n_bytes")).alias("n_bytes"), F.when(ok, F.col("sha256")).alias("sha256"), "elapsed_ms")
    return with_landing_status(described)


def with_landing_status(read: DataFrame) -> DataFrame:
    """Replace ``ok`` (whether a source was read) by the landing ``status``."""
    valid = F.col("ok") & ~F.col("file_name").isin(*INVALID_NAMES)
    winner = F.max(F.when(valid, F.col("source_order"))).over(Window.partitionBy("run_id", "file_name"))
    return read.withColumn("status", F.when(~F.col("ok"), "failed").when(~valid, "invalid_name")
                           .when(F.col("source_order") == winner, "landed").otherwise("superseded")).drop("ok")


def landing_status(att: DataFrame) -> DataFrame:
    """``landing_outcomes`` with the bodies, which are shuffled once, by run and source."""
    return landing_outcomes(att).join(att.select("run_ts", "source_order", "body"), ["run_ts", "source_order"])


def land_raw_report(status: DataFrame) -> DataFrame:
    """One row per successful attempt with its landing outcome."""
    return (status.where(F.col("status") != "failed")
            .select("run_id", "source_order", "file_name", "n_bytes", "sha256", "status"))


def fetch_summary(att: DataFrame) -> DataFrame:
    """Successful, failed and total attempts per run."""
    return (att.groupBy("run_id")
            .agg(F.count_if(is_success()).alias("successful"),
                 F.count_if(~is_success()).alias("failed"),
                 F.count(F.lit(1)).alias("total")))


def extraction_log(status: DataFrame, destination: str) -> DataFrame:
    """Run log events: start (step 0), destination (1), one outcome per
    source (2) and the totals (3).  Failures and invalid names are ERROR,
    everything else INFO.  Event times derive from the run start and each
    request's elapsed time, so the log is reproducible."""
    per_source = status.select(
        "run_id", F.lit(2).alias("step"), "source_order",
        (F.col("run_ts") + F.make_dt_interval(secs=F.coalesce("elapsed_ms", F.lit(0)) / 1000)).alias("logged_at"),
        F.when(F.col("status").isin("failed", "invalid_name"), "ERROR").otherwise("INFO").alias("level"),
        F.when(F.col("status") == "failed", "failed")
         .when(F.col("status") == "invalid_name", "invalid_name").otherwise("fetched").alias("event"),
        F.when(F.col("status") == "failed", F.format_string("no usable answer from %s", "url"))
         .when(F.col("status") == "invalid_name",
               F.format_string("answer from %s not stored: '%s' cannot name a file", "url", "file_name"))
         .otherwise(F.format_string("%s stored as %s", "url", "file_name")).alias("message"))
    runs = status.groupBy("run_id").agg(
        F.min("run_ts").alias("run_ts"),
        F.max(F.col("run_ts") + F.make_dt_interval(secs=F.coalesce("elapsed_ms", F.lit(0)) / 1000)).alias("end_ts"),
        F.count_if(F.col("status") != "failed").alias("ok"),
        F.count_if(F.col("status") == "failed").alias("bad"))
    null_order = F.lit(None).cast("int")
    start = runs.select("run_id", F.lit(0).alias("step"), null_order.alias("source_order"),
                        F.col("run_ts").alias("logged_at"), F.lit("INFO").alias("level"),
                        F.lit("start").alias("event"),
                        F.concat(F.lit("run begins, "),
                                 F.date_format("run_ts", LOG_TIME_FORMAT)).alias("message"))
    dest = runs.select("run_id", F.lit(1).alias("step"), null_order.alias("source_order"),
                       F.col("run_ts").alias("logged_at"), F.lit("INFO").alias("level"),
                       F.lit("destination").alias("event"),
                       F.concat(F.lit(f"landing folder: {destination.rstrip('/')}/run_id="),
                                F.col("run_id")).alias("message"))
    totals = runs.select("run_id", F.lit(3).alias("step"), null_order.alias("source_order"),
                         F.col("end_ts").alias("logged_at"), F.lit("INFO").alias("level"),
                         F.lit("totals").alias("event"),
                         F.format_string("sources: %d successful, %d failed", "ok", "bad").alias("message"))
    return start.unionByName(dest).unionByName(per_source).unionByName(totals)


def fatal_log(runs: DataFrame, error: BaseException, destination: str) -> DataFrame:
    """Run log of runs (``run_id, run_ts``) that an error ended: start, destination and the error."""
    ended = runs.select("run_id", "run_ts", F.lit(0).alias("source_order"), F.lit("").alias("url"),
                        F.lit("").alias("file_name"), F.lit("failed").alias("status"), F.lit(0).alias("elapsed_ms"))
    return extraction_log(ended, destination).where("step <> 2").withColumns({
        "level": F.when(F.col("step") == 3, "ERROR").otherwise(F.col("level")),
        "event": F.when(F.col("step") == 3, "fatal").otherwise(F.col("event")),
        "message": F.when(F.col("step") == 3, F.lit(f"run ended by {type(error).__name__}: {error}"[:2000]))
        .otherwise(F.col("message"))})


def fetch_latency_by_host(fetch_results: DataFrame) -> DataFrame:
    """Attempts, failures, failure rate and nearest-rank p50/p95 response
    times per source host, over all distinct attempts (reruns included).

    ``percentile_disc`` keeps per host one count per distinct response time,
    which the timeout bounds, so a host with most of the traffic still
    aggregates in bounded memory.
    """
    rows = fetch_results.dropDuplicates(["run_ts", "source_order"]).select(
        url_host("url").alias("host"), "status_code", "elapsed_ms")
    return (rows.groupBy("host")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(~is_success()).alias("failures"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY elapsed_ms)").cast("int").alias("p50_ms"),
                 F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY elapsed_ms)").cast("int").alias("p95_ms"))
            .withColumn("failure_rate", F.col("failures") / F.col("attempts"))
            .select("host", "attempts", "failures", "failure_rate", "p50_ms", "p95_ms"))
