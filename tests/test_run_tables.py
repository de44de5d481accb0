"""Tables stored by run: few files, replaced runs, and large runs in parts."""

import datetime as dt
import os

from pyspark.sql import functions as F
from shopflow.sources import run_tables as R

LOG = ("run_ts timestamp_ntz, source_order int, url string, status_code int, body binary, "
       "transport_error string, elapsed_ms int")


def stored_files(folder):
    return sorted(os.path.relpath(os.path.join(at, name), folder) for at, _, names in os.walk(folder)
                  for name in names if name.endswith(".parquet"))


def test_values_come_back_as_written(spark, scratch_dir):
    df = spark.sql("""select 'r1' run_id, 7L k, 1.50BD::decimal(12,2) d, date'2024-01-05' day, true b, x'00ff' body,
                      timestamp_ntz'2024-01-05 01:02:03.000004' at, 'ä"\n' t, null::int gone
                      union all select 'r2', 8L, null, null, null, null, null, '', 5""")
    written = R.write_by_run(df, f"{scratch_dir}/t").collect()
    assert sorted(r.run_id for r in written) == ["r1", "r2"]
    assert {r.n_bytes for r in written if r.run_id == "r1"} == {
        os.path.getsize(f"{scratch_dir}/t/run_id=r1/rows-00000.parquet")}
    found = R.read_by_run(spark, f"{scratch_dir}/t", df.schema)
    assert sorted(found.collect()) == sorted(df.collect())


def test_many_runs_are_read_by_as_many_tasks_as_few(spark, scratch_dir):
    def tasks(group, action):
        spark.sparkContext.setJobGroup(group, group)
        result, tracker = action(), spark.sparkContext.statusTracker()
        stages = {stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds}
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return result, sum(tracker.getStageInfo(stage).numTasks for stage in stages)

    read = {}
    for n in (2, 200):
        rows, out = spark.range(n).selectExpr("concat('r', id) run_id", "id k"), f"{scratch_dir}/{n}"
        R.write_by_run(rows, out)
        read[n] = tasks(out, lambda: R.read_by_run(spark, out, rows.schema).agg(F.sum("k")).first()[0])
    assert (read[2][0], read[200][0]) == (1, 19900)
    assert read[200][1] == read[2][1]


def test_only_the_named_runs_are_read(spark, scratch_dir):
    rows = spark.sql("select 'r1' run_id, 1L k union all select 'r2', 2L")
    R.write_by_run(rows, f"{scratch_dir}/t")
    with open(f"{scratch_dir}/t/run_id=r2/rows-00000.parquet", "wb") as file:
        file.write(b"not Parquet: made up for this test")
    runs = spark.sql("select 'r1' run_id union all select 'r1' union all select 'r3'")
    assert [tuple(r) for r in R.read_by_run(spark, f"{scratch_dir}/t", rows.schema, runs).collect()] == [("r1", 1)]


def test_large_runs_are_split_and_lose_parts_again(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(R, "RECORDS_PER_FILE", 100)
    rows = spark.range(250).select(F.lit("r1").alias("run_id"), F.col("id").alias("record_no")).unionByName(
        spark.range(5).select(F.lit("r2").alias("run_id"), F.col("id").alias("record_no")))
    out, runs = f"{scratch_dir}/t", rows.select("run_id").distinct()
    R.write_by_run(rows, out, runs, R.part_of())
    assert len(stored_files(out)) == 4
    assert R.read_by_run(spark, out, rows.schema).exceptAll(rows).isEmpty()
    R.write_by_run(rows.where("run_id = 'r1' and record_no >= 150"), out, runs.where("run_id = 'r1'"), R.part_of())
    counts = R.read_by_run(spark, out, rows.schema).groupBy("run_id").count().collect()
    assert {r["run_id"]: r["count"] for r in counts} == {"r1": 100, "r2": 5}
