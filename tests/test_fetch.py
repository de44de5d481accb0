"""Fetch runs on handmade logs: reruns, failures, names, landing, the run
log and the concurrent fetcher.  Hosts, URLs and bodies are made up for the
tests."""

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from shopflow.sources import fetch as FE
from shopflow.sources.landing import land_bodies
from shopflow.sources.transport import FetchOutcome, fetch_sources

SCHEMA = ("run_ts timestamp_ntz, source_order int, url string, status_code int, body binary, "
          "transport_error string, elapsed_ms int")
T1 = dt.datetime(2024, 1, 2, 15, 4, 5, 100)
T1_RERUN = dt.datetime(2024, 1, 2, 15, 4, 5, 900)
T2 = dt.datetime(2024, 1, 3, 8, 0, 0)
H = "https://files.example.test/x"


@pytest.fixture
def log(spark):
    rows = [
        # first attempt of a run that is rerun within the same second
        (T1, 1, f"{H}/dim_store.csv", 200, b"old", None, 10),
        (T1_RERUN, 1, f"{H}/dim_store.csv", 200, b"store_id\n1\n", None, 10),
        (T1_RERUN, 2, f"{H}/fact_sales.csv?sig=1#t", 200, b"a,b\r\n1,2\r\n", None, 20),
        (T1_RERUN, 3, f"{H}/dim_date/", 200, b"x", None, 30),
        (T1_RERUN, 4, f"{H}/gone.csv", 404, b"not found", None, 40),
        (T1_RERUN, 5, f"{H}/moved.csv", 301, b"", None, 50),
        (T1_RERUN, 6, f"{H}/slow.csv", None, None, "timeout: read timed out", 30000),
        (T1_RERUN, 6, f"{H}/slow.csv", None, None, "timeout: read timed out", 30000),
        (T1_RERUN, 7, f"{H}/bad.csv", None, None, "other: unsupported encoding", 5),
        (T1_RERUN, 8, f"https://Mirror.example.test/y/dim_store.csv", 200, b"", None, 60),
        (T1_RERUN, 9, f"{H}/..", 200, b"dots", None, 5),
        # a run where every request failed
        (T2, 1, f"{H}/dim_store.csv", 500, b"oops", None, 7),
        (T2, 2, f"{H}/fact_sales.csv", None, None, "connect: refused", 8),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_rerun_in_same_second_replaces_run(log):
    att = FE.attempts(log)
    runs = {r.run_id: r.n for r in att.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert runs == {"2024-01-02_15-04-05": 9, "2024-01-03_08-00-00": 2}
    old = att.where((F.col("source_order") == 1) & (F.col("run_id") == "2024-01-02_15-04-05")).first()
    assert bytes(old.body) == b"store_id\n1\n"


def test_file_names_are_taken_byte_for_byte(log):
    names = {r.source_order: r.file_name for r in FE.source_file_name(FE.attempts(log))
             .where(F.col("run_id") == "2024-01-02_15-04-05").collect()}
    assert names[2] == "fact_sales.csv?sig=1#t"
    assert names[3] == ""
    assert names[9] == ".."


def test_error_classes(log):
    rows = {(r.run_id[:10], r.source_order): r for r in FE.classify_fetch_errors(FE.attempts(log)).collect()}
    ok = rows[("2024-01-02", 2)]
    assert ok.ok and ok.error_class is None and ok.error is None and ok.has_body
    assert rows[("2024-01-02", 4)].error_class == "http"
    assert rows[("2024-01-02", 5)].error_class == "http"
    assert rows[("2024-01-02", 6)].error.startswith("HTTP error: ")
    assert rows[("2024-01-02", 7)].error_class == "unexpected"
    assert rows[("2024-01-02", 7)].error.startswith("Unexpected error: ")
    assert rows[("2024-01-03", 2)].error_class == "http"


def test_summary_counts_every_attempt(log):
    s = {r.run_id: (r.successful, r.failed, r.total) for r in FE.fetch_summary(FE.attempts(log)).collect()}
    assert s["2024-01-02_15-04-05"] == (5, 4, 9)
    assert s["2024-01-03_08-00-00"] == (0, 2, 2)


def test_landing_status_and_collisions(log):
    st = {r.source_order: r for r in FE.land_raw_report(FE.landing_status(FE.attempts(log)))
          .where(F.col("run_id") == "2024-01-02_15-04-05").collect()}
    assert st[1].status == "superseded" and st[8].status == "landed"
    assert st[8].n_bytes == 0 and st[8].sha256 == hashlib.sha256(b"").hexdigest()
    assert st[3].status == "invalid_name" and st[9].status == "invalid_name"
    assert st[2].sha256 == hashlib.sha256(b"a,b\r\n1,2\r\n").hexdigest()
    assert set(st) == {1, 2, 3, 8, 9}


def test_landed_files_are_byte_exact_and_rewrites_are_idempotent(spark, log, scratch_dir):
    status = FE.landing_status(FE.attempts(log)).where(F.col("status") == "landed")
    root = os.path.join(scratch_dir, "landing")
    for _ in range(2):
        written = land_bodies(status, root).collect()
    assert len(written) == 2
    folder = os.path.join(root, "run_id=2024-01-02_15-04-05")
    assert sorted(os.listdir(folder)) == ["dim_store.csv", "fact_sales.csv?sig=1#t"]
    with open(os.path.join(folder, "fact_sales.csv?sig=1#t"), "rb") as fh:
        assert fh.read() == b"a,b\r\n1,2\r\n"
    with open(os.path.join(folder, "dim_store.csv"), "rb") as fh:
        assert fh.read() == b""
    assert not [n for n in os.listdir(folder) if n.startswith(".")]


def test_run_log_has_n_plus_three_events_in_order(log):
    events = FE.extraction_log(FE.landing_status(FE.attempts(log)), "/landing").collect()
    run = sorted([e for e in events if e.run_id == "2024-01-02_15-04-05"],
                 key=lambda e: (e.step, e.source_order or 0))
    assert len(run) == 9 + 3
    assert [e.event for e in run[:2]] == ["start", "destination"] and run[-1].event == "totals"
    assert "5 successful, 4 failed" in run[-1].message
    by_order = {e.source_order: e for e in run if e.step == 2}
    assert by_order[3].event == "invalid_name" and by_order[3].level == "ERROR"
    assert by_order[4].event == "failed" and by_order[2].level == "INFO"


def test_latency_percentiles_are_nearest_rank(spark):
    rows = [(T1, i, f"https://h.example.test/{i}.csv", 200, b"", None, ms)
            for i, ms in enumerate([10, 20, 30, 40, 50, 60, 70, 80, 90, 100], start=1)]
    out = FE.fetch_latency_by_host(spark.createDataFrame(rows, SCHEMA)).first()
    assert (out.attempts, out.p50_ms, out.p95_ms) == (10, 50, 100)


class FakeTransport:
    """Made-up responses keyed by URL suffix; never touches a network."""

    def fetch(self, url, timeout, context=None):
        if url.endswith("missing.csv"):
            return FetchOutcome(404, b"no", None, None, 3)
        if url.endswith("boom.csv"):
            return FetchOutcome(None, None, "other", "client exploded", 1)
        return FetchOutcome(200, url.encode(), None, None, 2)


def test_fetcher_returns_one_result_per_url(spark):
    manifest = spark.createDataFrame(
        [(i, f"https://h.example.test/{n}") for i, n in
         enumerate(["a.csv", "missing.csv", "boom.csv", "b.csv?x=1", "c/"], start=1)],
        "source_order int, url string")
    res = {r.source_order: r for r in fetch_sources(manifest, FakeTransport(), threads=3, partitions=2).collect()}
    assert len(res) == 5
    assert res[1].status_code == 200 and bytes(res[1].content) == b"https://h.example.test/a.csv"
    assert res[2].status_code == 404 and res[2].content is None
    assert res[3].failure_kind == "other" and res[3].status_code is None
    assert res[4].file_name == "b.csv?x=1" and res[5].file_name == ""


def test_http_transport_reports_failures_without_raising():
    from shopflow.sources.transport import HttpTransport

    refused = HttpTransport().fetch("http://127.0.0.1:9/none.csv", 2.0)
    assert refused.status_code is None and refused.failure_kind in ("connect", "timeout", "protocol")
    broken = HttpTransport().fetch("not a url", 2.0)
    assert broken.status_code is None and broken.failure_kind == "other"


def test_live_fetch_results_are_stored_per_run(spark, scratch_dir):
    from shopflow.plans.fetch_jobs import store_snapshot

    urls = spark.createDataFrame([("https://h.example.test/b.csv", 2), ("https://h.example.test/a.csv", 1)],
                                 "link string, pos long")
    manifest = FE.manifest_of(urls, "link", "pos")
    fetched = fetch_sources(manifest, FakeTransport(), threads=2)
    out = os.path.join(scratch_dir, "snapshots")
    for _ in range(2):
        store_snapshot(fetched, out, dt.datetime(2024, 1, 2, 15, 4, 5, 123)).count()
    stored = spark.read.parquet(out)
    assert stored.count() == 2
    assert {r.run_id for r in stored.select("run_id").collect()} == {"2024-01-02_15-04-05"}
