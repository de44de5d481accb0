"""Live fetch runs over files made up for the tests."""

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from shopflow.plans.live_fetch import live_fetch
from shopflow.sources.live_fetch import copy_source, error_text

T = dt.datetime(2024, 5, 6, 7, 8, 9)
SCHEMA = "run_id string, run_ts timestamp_ntz, source_order int, url string"


def sources(folder, names):
    os.makedirs(folder, exist_ok=True)
    for name, body in names.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(body)


def landed(out):
    found = {}
    for at, _, names in os.walk(f"{out}/landing"):
        for name in names:
            with open(os.path.join(at, name), "rb") as f:
                found[os.path.relpath(os.path.join(at, name), f"{out}/landing")] = f.read()
    return found


def test_sources_are_read_landed_and_logged(spark, scratch_dir):
    big = os.urandom(20 << 20)
    sources(f"{scratch_dir}/a", {"one.csv": b"x\r\n\xff", "two.csv?v=1#t%20": b"", "big.csv": big})
    sources(f"{scratch_dir}/b", {"one.csv": b"later"})
    urls = [f"{scratch_dir}/a/one.csv", f"{scratch_dir}/a/two.csv?v=1#t%20", f"{scratch_dir}/b/one.csv",
            f"{scratch_dir}/gone.csv", f"{scratch_dir}/a/", f"file://{scratch_dir}/a/big.csv"]
    rows = [("r1", T, i, u) for i, u in enumerate(urls, 1)] + [("r2", T, 1, urls[0]), ("r3", T, 1, urls[3])]
    manifest = spark.createDataFrame(rows, SCHEMA)
    out = f"{scratch_dir}/out"
    for _ in range(2):  # a rerun replaces the run
        found = {(r.run_id, r.source_order): r for r in live_fetch(manifest, out).collect()}
        assert [found["r1", i].status for i in range(1, 7)] == [
            "superseded", "landed", "landed", "failed", "failed", "landed"]
        assert (found["r1", 6].n_bytes, found["r1", 6].sha256) == (len(big), hashlib.sha256(big).hexdigest())
        assert found["r1", 4].n_bytes is None and found["r1", 4].error.startswith("Unexpected error: FileNotFound")
        assert landed(out) == {"run_id=r1/one.csv": b"later", "run_id=r1/two.csv?v=1#t%20": b"",
                               "run_id=r1/big.csv": big, "run_id=r2/one.csv": b"x\r\n\xff"}
        log = spark.read.parquet(f"{out}/log").where("run_id = 'r1'").orderBy("step", "source_order").collect()
        assert [r.event for r in log] == ["start", "destination", "fetched", "fetched", "fetched", "failed", "failed",
                                          "fetched", "totals"]
        marks = {r.run_id: (r.successful, r.failed) for r in spark.read.parquet(f"{out}/completed").collect()}
        assert marks == {"r1": (4, 2), "r2": (1, 0), "r3": (0, 1)}
        assert os.listdir(f"{out}/staging") == []


def test_an_error_while_writing_is_logged_and_raised(spark, scratch_dir):
    sources(f"{scratch_dir}/a", {"one.csv": b"x"})
    manifest = spark.createDataFrame([("r1", T, 1, f"{scratch_dir}/a/one.csv")], SCHEMA)
    out = f"{scratch_dir}/out"
    live_fetch(manifest, out)
    # A folder in the file's place, as any obstacle would be.
    blocked = spark.createDataFrame([("r1", T, 1, f"{scratch_dir}/a/one.csv")], SCHEMA).withColumn(
        "location", F.col("url")).withColumn("url", F.lit("https://shop.example.test/x/blocked"))
    os.makedirs(f"{out}/landing/run_id=r1/blocked/inner")
    with pytest.raises(Exception, match="blocked"):
        live_fetch(blocked, out)
    log = spark.read.parquet(f"{out}/log").orderBy("step").collect()
    assert [(r.event, r.level) for r in log] == [("start", "INFO"), ("destination", "INFO"), ("fatal", "ERROR")]
    assert "run ended by" in log[2].message
    assert spark.read.parquet(f"{out}/completed").where("total is not null").count() == 0


def test_time_limit_and_error_classes(tmp_path):
    source = tmp_path / "source"
    source.write_bytes(b"x" * 100)
    size, digest, error, _ = copy_source(str(source), str(tmp_path / "copy"), timeout=-1)
    assert size is digest is None and error.startswith("HTTP error: TimeoutError")
    assert error_text(ConnectionResetError("reset")).startswith("HTTP error: ")
    assert error_text(ValueError("odd")).startswith("Unexpected error: ")
