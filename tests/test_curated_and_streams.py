"""Curated merges and streaming feeds against their batch definitions.

Feeds are written as several Parquet files in load order; jobs are stopped
after part of the feed and resumed, and batches are applied out of order
and twice."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from frames import assert_same_rows
from shopflow.operators import current as C
from shopflow.operators import kpis as K
from shopflow.plans import curation, streams
from shopflow.sources.tables import read_table


def write_feed(df, folder, n_files):
    """Split ``df`` by load time into ``n_files`` files, oldest first."""
    ranked = df.withColumn("_b", F.ntile(n_files).over(Window.orderBy("loaded_at")))
    paths = []
    for b in range(1, n_files + 1):
        p = os.path.join(folder, f"part-{b:03d}")
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def stage(paths, feed_dir, upto):
    """Make the first ``upto`` feed files visible in ``feed_dir``."""
    os.makedirs(feed_dir, exist_ok=True)
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(feed_dir, f"{os.path.basename(p)}.parquet")
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


def test_sales_upsert_any_order_and_repeats(spark, sf0001, scratch_dir):
    feed = read_table(spark, sf0001, "fact_sales")
    days = sorted(r[0] for r in feed.select(F.to_date("loaded_at")).distinct().collect())
    chunks = [days[i::5] for i in range(5)]
    table = os.path.join(scratch_dir, "sales")
    for idx in [3, 0, 4, 3, 1, 2, 0]:
        batch = feed.where(F.to_date("loaded_at").isin(chunks[idx]))
        curation.merge_sales_batch(spark, table, batch)
    got = spark.read.parquet(table).select(*curation.SALES_COLUMNS).toPandas()
    want = C.current_sales(feed).select(*curation.SALES_COLUMNS).toPandas()
    assert_same_rows(got, want)


def test_returns_and_customers_reload_adds_nothing(spark, sf001):
    first = curation.returns_dedup(spark, sf001).count()
    assert curation.returns_dedup(spark, sf001).count() == first
    assert first == read_table(spark, sf001, "fact_returns").select("return_id").distinct().count()
    cust = curation.customer_dim_upsert(spark, sf001).toPandas()
    want = C.current_customers(read_table(spark, sf001, "dim_customer")).select(*curation.CUSTOMER_COLUMNS).toPandas()
    assert_same_rows(cust, want)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    base = str(tmp_path_factory.mktemp("feeds"))
    sales = write_feed(read_table(spark, root, "fact_sales"), os.path.join(base, "sales_parts"), 6)
    rets = write_feed(read_table(spark, root, "fact_returns"), os.path.join(base, "returns_parts"), 4)
    return root, base, sales, rets


def test_stream_dedup_and_late_rows_survive_restarts(spark, feeds):
    root, base, sales, _ = feeds
    feed_dir, out = os.path.join(base, "f1"), os.path.join(base, "o1")
    stage(sales, feed_dir, 2)
    streams.stream_sales_dedup(spark, root, source=feed_dir, out=out, files_per_trigger=1)
    stage(sales, feed_dir, 6)
    got = streams.stream_sales_dedup(spark, root, source=feed_dir, out=out, files_per_trigger=2)
    got = streams.stream_sales_dedup(spark, root, source=feed_dir, out=out)
    want = read_table(spark, root, "fact_sales").distinct()
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    late = streams.stream_late_sales(spark, root, source=feed_dir, out=os.path.join(base, "o2"))
    expected = want.where((F.unix_micros(F.col("loaded_at").cast("timestamp"))
                               - F.unix_micros(F.col("sale_ts").cast("timestamp"))) > 48 * 3600 * 1_000_000)
    assert late.count() == expected.count()


def test_stream_dedup_and_late_rows_keep_backfills(spark, feeds):
    root, base, sales, _ = feeds
    feed_dir = os.path.join(base, "f5")
    want = read_table(spark, root, "fact_sales").distinct()
    late = want.where((F.unix_micros(F.col("loaded_at").cast("timestamp"))
                       - F.unix_micros(F.col("sale_ts").cast("timestamp"))) > 48 * 3600 * 1_000_000)
    for count in (3, 6):
        stage(sales[::-1], feed_dir, count)
        got = streams.stream_sales_dedup(spark, root, source=feed_dir, out=os.path.join(base, "o5"), files_per_trigger=1)
        got_late = streams.stream_late_sales(spark, root, source=feed_dir, out=os.path.join(base, "o6"),
                                             files_per_trigger=1)
    assert got.count() == want.count() and got.exceptAll(want.select(*got.columns)).count() == 0
    assert got_late.count() == late.count()


def test_store_daily_revenue_and_daily_kpis_match_batch(spark, feeds):
    root, base, sales, rets = feeds
    sdir, rdir = os.path.join(base, "s3"), os.path.join(base, "r3")
    stage(sales, sdir, 3)
    stage(rets, rdir, 2)
    streams.stream_store_daily_revenue(spark, root, source=sdir, out=os.path.join(base, "o3"), files_per_trigger=1)
    streams.incremental_report(spark, root, sales_source=sdir, returns_source=rdir, out=os.path.join(base, "o4"),
                               files_per_trigger=1)
    stage(sales, sdir, 6)
    stage(rets, rdir, 4)
    rev = streams.stream_store_daily_revenue(spark, root, source=sdir, out=os.path.join(base, "o3"),
                                             files_per_trigger=2).toPandas()
    kpis = streams.incremental_report(spark, root, sales_source=sdir, returns_source=rdir,
                                      out=os.path.join(base, "o4")).toPandas()
    s = C.current_sales(read_table(spark, root, "fact_sales"))
    r = C.unique_returns(read_table(spark, root, "fact_returns"))
    want_rev = (s.withColumn("sale_date", F.to_date("sale_ts")).groupBy("store_id", "sale_date")
                .agg(F.countDistinct("order_id").alias("n_orders"), F.sum("quantity").cast("bigint").alias("units"),
                     F.sum("net_amount").cast("decimal(38,4)").alias("revenue"))).toPandas()
    assert_same_rows(rev, want_rev, list(want_rev.columns))
    want_kpis = K.daily_kpis(s, r).toPandas()
    assert_same_rows(kpis, want_kpis, list(want_kpis.columns))


def test_returns_stream_counts_each_return_once(spark, feeds):
    root, base, _, rets = feeds
    rdir = os.path.join(base, "r5")
    stage(rets, rdir, 1)
    streams.stream_returns_daily(spark, root, source=rdir, out=os.path.join(base, "o5"))
    stage(rets, rdir, 4)
    got = streams.stream_returns_daily(spark, root, source=rdir, out=os.path.join(base, "o5")).toPandas()
    r = C.unique_returns(read_table(spark, root, "fact_returns"))
    want = (r.groupBy(F.to_date("return_ts").alias("return_date"))
            .agg(F.countDistinct("return_id").alias("n_returns"),
                 F.sum("returned_quantity").cast("bigint").alias("returned_units"),
                 F.sum("refund_amount").cast("decimal(38,4)").alias("refunds"))).toPandas()
    assert_same_rows(got, want, list(want.columns))


def test_merge_moves_a_key_between_partitions(spark, scratch_dir):
    from shopflow.sources.curated import merge_latest

    table = os.path.join(scratch_dir, "t")
    schema = "k long, v long, p string"
    merge_latest(spark, table, spark.createDataFrame([(1, 1, "a"), (2, 1, "a")], schema), ["k"], "v", "p")
    merge_latest(spark, table, spark.createDataFrame([(1, 2, "b")], schema), ["k"], "v", "p")
    merge_latest(spark, table, spark.createDataFrame([(2, 0, "c")], schema), ["k"], "v", "p")
    got = sorted((r.k, r.v, r.p) for r in spark.read.parquet(table).collect())
    assert got == [(1, 2, "b"), (2, 1, "a")]
    stable = os.path.join(scratch_dir, "s")
    merge_latest(spark, stable, spark.createDataFrame([(1, 1, "a")], schema), ["k"], "v", "p", True)
    merge_latest(spark, stable, spark.createDataFrame([(1, 2, "a"), (3, 1, "b")], schema), ["k"], "v", "p", True)
    assert sorted((r.k, r.v) for r in spark.read.parquet(stable).collect()) == [(1, 2), (3, 1)]


def test_a_key_that_leaves_its_partition_alone_is_found_once(spark, scratch_dir):
    from shopflow.sources.curated import merge_latest

    table = os.path.join(scratch_dir, "t")
    schema = "k long, v long, p string"
    merge_latest(spark, table, spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], schema), ["k"], "v", "p")
    merge_latest(spark, table, spark.createDataFrame([(1, 2, "b")], schema), ["k"], "v", "p")
    assert sorted((r.k, r.v, r.p) for r in spark.read.parquet(table).collect()) == [(1, 2, "b"), (2, 1, "b")]


def day_files(result):
    return {d: sorted(os.listdir(os.path.join(result, d))) for d in os.listdir(result) if d.startswith("day=")}


def corrected_sales(spark, root, feed, name):
    """One sale line delivered again with another day, channel and amount (made up)."""
    line = C.current_sales(read_table(spark, root, "fact_sales")).orderBy("sale_ts", "order_id", "line_no").limit(1)
    changed = line.withColumns({"sale_ts": F.col("sale_ts") + F.expr("INTERVAL 40 DAYS"), "channel": F.lit("phone"),
                                "net_amount": F.lit(1).cast("decimal(14,4)"),
                                "loaded_at": F.col("loaded_at") + F.expr("INTERVAL 900 DAYS")})
    part = os.path.join(feed, name)
    changed.coalesce(1).write.parquet(part + ".made")
    made = next(f for f in os.listdir(part + ".made") if f.endswith(".parquet"))
    os.rename(os.path.join(part + ".made", made), part)
    return line.first()


def test_only_touched_days_are_rewritten_and_replays_change_nothing(spark, feeds, monkeypatch):
    from shopflow.streaming import feeds as FD

    root, base, sales, rets = feeds
    sdir, rdir, out, mix = (os.path.join(base, n) for n in ("s7", "r7", "o7", "m7"))
    stage(sales, sdir, 6)
    stage(rets, rdir, 4)
    streams.incremental_report(spark, root, sales_source=sdir, returns_source=rdir, out=out)
    streams.stream_channel_mix(spark, root, source=sdir, out=mix, files_per_trigger=2)
    before = day_files(f"{out}/kpis")
    old = corrected_sales(spark, root, base, "late.parquet")
    os.link(os.path.join(base, "late.parquet"), os.path.join(sdir, "late.parquet"))

    # The first attempts stop after the merge, before any result is written.
    with monkeypatch.context() as broken:
        broken.setattr(FD, "_replace_periods", lambda *args: 1 / 0)
        for attempt in (lambda: streams.incremental_report(spark, root, sales_source=sdir, returns_source=rdir, out=out),
                        lambda: streams.stream_channel_mix(spark, root, source=sdir, out=mix)):
            with pytest.raises(Exception, match="division by zero"):
                attempt()
    kpis = streams.incremental_report(spark, root, sales_source=sdir, returns_source=rdir, out=out)
    shares = streams.stream_channel_mix(spark, root, source=sdir, out=mix)

    lines = C.current_sales(spark.read.parquet(sdir))
    want = K.daily_kpis(lines, C.unique_returns(read_table(spark, root, "fact_returns"))).toPandas()
    assert_same_rows(kpis.toPandas(), want, list(want.columns))
    want = K.channel_mix_monthly(lines).toPandas()
    assert_same_rows(shares.toPandas(), want, list(want.columns))
    after = day_files(f"{out}/kpis")
    day = old.sale_ts.date()
    assert {d for d in after if after[d] != before.get(d)} == {f"day={day}", f"day={day + dt.timedelta(days=40)}"}


def test_days_touched_by_both_feeds_are_recomputed_once(spark, feeds, monkeypatch):
    from shopflow.streaming import feeds as FD

    root, base, sales, rets = feeds
    sdir, rdir, out = (os.path.join(base, n) for n in ("s8", "r8", "o8"))
    written, replace = [], FD._replace_periods

    def counted(result, periods, path, period):
        written.append(sorted(r[0] for r in periods.collect()))
        replace(result, periods, path, period)

    monkeypatch.setattr(FD, "_replace_periods", counted)
    stage(sales, sdir, 3)
    stage(rets, rdir, 2)
    for _ in range(2):  # nothing new arrives for the second call
        streams.incremental_report(spark, root, sales_source=sdir, returns_source=rdir, out=out, files_per_trigger=1)
    lines, returns = C.current_sales(spark.read.parquet(sdir)), C.unique_returns(spark.read.parquet(rdir))
    want = K.daily_kpis(lines, returns).toPandas()
    assert written == [sorted(want["day"])]

    # The job stops between the two feeds; the days of the merged sales are not forgotten.
    stage(sales, sdir, 6)
    with monkeypatch.context() as broken:
        broken.setattr(FD, "returns_updater", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            streams.incremental_report(spark, root, sales_source=sdir, returns_source=rdir, out=out)
    kpis = streams.incremental_report(spark, root, sales_source=sdir, returns_source=rdir, out=out).toPandas()
    want = K.daily_kpis(C.current_sales(spark.read.parquet(sdir)), returns).toPandas()
    assert_same_rows(kpis, want, list(want.columns))


def test_a_late_row_reads_only_the_months_it_touches(spark, scratch_dir, monkeypatch):
    from shopflow.sources import curated
    from shopflow.streaming import feeds as FD

    table = os.path.join(scratch_dir, "t")
    schema = "k long, v long, ts timestamp_ntz, m date"

    def rows(*of):
        return spark.createDataFrame(
            [(k, v, dt.datetime(2024, month, 5), dt.date(2024, month, 1)) for k, v, month in of], schema)

    def months_read(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return set(re.findall(r"\d{4}-\d\d(?=-01)", " ".join(re.findall(r"PartitionFilters: \[([^]]*)\]", plan))))

    merged, seen, latest = [], [], curated._latest
    curated.merge_latest(spark, table, rows((1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 1, 4)), ["k"], "v", "m")
    monkeypatch.setattr(curated, "_latest", lambda df, *args: merged.append(df) or latest(df, *args))
    curated.merge_latest(spark, table, rows((1, 2, 2), (1, 3, 3)), ["k"], "v", "m",
                         before=lambda changed: seen.extend((r.k, r.v) for r in changed.collect()))
    assert [months_read(df) for df in merged] == [set(), {"2024-01", "2024-03"}] and sorted(seen) == [(1, 1), (1, 3)]
    assert sorted((r.k, r.v, r.m.month) for r in spark.read.parquet(table).collect()) == [
        (1, 3, 3), (2, 1, 2), (3, 1, 3), (4, 1, 4)]
    days = spark.createDataFrame([(dt.date(2024, 2, 5),), (dt.date(2024, 2, 6),)], "d date")
    again = FD._rows_of_periods(spark, table, days, "m", "ts")
    assert months_read(again) == {"2024-02"} and [r.k for r in again.collect()] == [2]
