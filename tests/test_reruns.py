"""Jobs that write can run again without adding or changing anything."""

import os

from pyspark.sql import functions as F

from shopflow.plans import curation, fetch_jobs, reports
from shopflow.session import dataset_dir


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_fetch_run_twice(spark, sf0001):
    first = rows(fetch_jobs.fetch_run(spark, sf0001))
    second = rows(fetch_jobs.fetch_run(spark, sf0001))
    assert first == second
    out = dataset_dir(spark, sf0001, "fetch")
    log = spark.read.parquet(f"{out}/log")
    per_run = {r.run_id: r.n for r in log.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = {}
    for r in first:
        sizes[r[0]] = sizes.get(r[0], 0) + 1
    assert per_run == {k: v + 3 for k, v in sizes.items()}
    assert spark.read.parquet(f"{out}/completed").count() == len(sizes)
    landed = [r for r in first if r[4] == "landed"]
    names = {(r[0], r[3]) for r in landed}
    assert len(names) == len(landed)
    for run, name in names:
        assert os.path.exists(os.path.join(out, "landing", f"run_id={run}", name))


def test_daily_report_run_replaces_its_day(spark, sf0001):
    a = rows(reports.daily_report_run(spark, sf0001))
    b = rows(reports.daily_report_run(spark, sf0001))
    assert a == b and len(a) == 9
    out = dataset_dir(spark, sf0001, "daily_report")
    assert spark.read.parquet(f"{out}/report").count() == 9
    assert spark.read.parquet(f"{out}/outbox").count() == 1


def test_chart_tables_are_replaced(spark, sf0001):
    a = rows(reports.chart_data_run(spark, sf0001))
    b = rows(reports.chart_data_run(spark, sf0001))
    assert a == b
    out = dataset_dir(spark, sf0001, "charts")
    assert spark.read.parquet(f"{out}/top_products").count() == sum(1 for r in a if r[0] == "top_products")


def test_curated_jobs_twice(spark, sf0001):
    for job in (curation.sales_quarantine, curation.customer_scd2_history, curation.sales_upsert,
                curation.customer_dim_upsert, curation.returns_dedup):
        assert rows(job(spark, sf0001)) == rows(job(spark, sf0001))


def test_reports_follow_completed_migrations(spark, sf0001):
    from shopflow.plans import end_to_end, streams

    rep = streams.migrated_run_reports(spark, sf0001).toPandas()
    done = spark.read.parquet(f"{dataset_dir(spark, sf0001, 'streams')}/run_reports/migrate/completed") \
        .select("run_id").distinct().count()
    assert len(rep) == 9 * done and rep.groupby("run_id").size().eq(9).all()
    again = streams.migrated_run_reports(spark, sf0001).toPandas()
    assert len(again) == len(rep)
    latest = end_to_end.fetch_to_report(spark, sf0001).toPandas()
    if len(latest):
        run = latest["run_id"].iloc[0]
        mine = rep[rep["run_id"] == run].sort_values("metric")["value"].fillna(-1).tolist()
        assert mine == latest.sort_values("metric")["value"].fillna(-1).tolist()
