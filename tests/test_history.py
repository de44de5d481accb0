"""Changes between snapshots, and sales seen at their own time (rows made up for the tests)."""

import datetime as dt
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from shopflow.operators.changes import snapshot_changes
from shopflow.operators.history import report_restatements, segment_revenue_at_sale
from shopflow.operators.star import join_attributes


def test_changes_replay_to_each_snapshot(spark):
    rng = random.Random(0)
    rows, copies = [], {}
    for run in ("a", "b", "d", "e"):
        copy = {}
        for n in range(1, rng.randrange(20, 60)):
            key, text = rng.choice([*range(30), None]), rng.choice(["x", "X", "", None])
            rows.append((run, n, key, key and key % 3, text))
            if key is not None and key % 3 is not None:
                copy[key] = (key and key % 3, text)
        copies[run] = copy
    records = spark.createDataFrame(rows, "run_id string, record_no long, k int, m int, text string")
    changes = snapshot_changes(records, ["k"]).collect()
    state = {}
    for run, copy in copies.items():
        before = dict(state)
        for c in (c for c in changes if c.run_id == run):
            assert c.record_key == str(c.k)
            assert c.change == ("deleted" if c.k not in copy else "updated" if c.k in before else "inserted")
            if c.change == "deleted":
                del state[c.k]
            else:
                assert before.get(c.k) != (c.m, c.text)
                state[c.k] = (c.m, c.text)
        assert state == copy


def test_changes_shuffle_the_records_once(spark):
    rows = [("a", 1, 1, "x"), ("a", 2, 1, "y"), ("a", 3, None, "x"), ("a", 4, 2, None), ("b", 1, 2, None),
            ("b", 1, 2, None), ("c", 1, 1, "y"), ("c", 2, 2, ""), ("d", 1, None, "x")]
    records = spark.createDataFrame(rows, "run_id string, record_no long, k int, text string")
    changes = snapshot_changes(records, ["k"])
    assert sorted((c.run_id, c.k, c.change, c.text) for c in changes.collect() if c.change != "deleted") == [
        ("a", 1, "inserted", "y"), ("a", 2, "inserted", None), ("c", 1, "inserted", "y"), ("c", 2, "updated", "")]
    assert [(c.run_id, c.k, c.text) for c in changes.where("change = 'deleted'").collect()] == [("b", 1, None)]
    assert snapshot_changes(records.where("k is null"), ["k"]).count() == 0
    plan = changes._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*\bk#", plan)) == 1, plan


T = dt.datetime


def test_segments_are_those_of_the_sale(spark):
    customers = spark.createDataFrame(
        [(1, " Home ", T(2024, 2, 1)), (1, " Home ", T(2024, 2, 1)), (1, "Corporate", T(2024, 3, 1)), (2, None, T(2024, 1, 1))],
        "customer_id long, segment string, updated_at timestamp_ntz")
    sales = spark.createDataFrame(
        [(1, 1, 1, T(2024, 1, 5), Decimal(5)), (1, 2, 1, T(2024, 1, 5), Decimal(1)), (2, 1, 1, T(2024, 3, 1), Decimal(7)),
         (3, 1, 2, T(2024, 3, 2), Decimal(2)), (4, 1, None, T(2024, 3, 2), Decimal(3)), (5, 1, 9, T(2024, 3, 2), Decimal(4))],
        "order_id long, line_no int, customer_id long, sale_ts timestamp_ntz, net_amount decimal(14,4)")
    got = {(r.period.month, r.segment_key): (r.n_customers, r.n_orders, int(r.revenue))
           for r in segment_revenue_at_sale(sales, customers).collect()}
    assert got == {(1, "home"): (1, 1, 6), (3, "corporate"): (1, 1, 7), (3, "unknown"): (2, 3, 9)}


def test_days_without_late_or_corrected_rows_show_no_change(spark):
    rows = [(1, 1, T(2024, 1, 1, 9), 10, T(2024, 1, 1, 10)), (2, 1, T(2024, 1, 2, 9), 10, T(2024, 1, 2, 10)),
            (2, 1, T(2024, 1, 2, 9), 8, T(2024, 1, 5)), (3, 1, T(2024, 1, 2, 23), 5, T(2024, 1, 3)),
            (4, 1, T(2024, 1, 3), 1, T(2024, 1, 9))]
    sales = spark.createDataFrame([(a, b, c, Decimal(d), e) for a, b, c, d, e in rows],
                                  "order_id long, line_no int, sale_ts timestamp_ntz, net_amount decimal(14,4), loaded_at timestamp_ntz")
    got = {r.day.day: tuple(r)[1:] for r in report_restatements(sales).collect()}
    assert got == {1: (1, 1, 10, 10, 0, 0, 0.0), 2: (1, 2, 10, 13, 5, -2, 0.3), 3: (0, 1, 0, 1, 1, 0, None)}


def test_guest_lines_are_spread_over_tasks(spark):
    """Lines without a customer keep their row, match nobody, and do not meet in one task."""
    lines = spark.range(4000).selectExpr("id as order_id", "if(id % 4 = 0, id % 50, null) as customer_id")
    customers = spark.range(50).selectExpr("id as customer_id", "concat('c', id) as customer_name")
    # Small tables would be broadcast; a hint asks for the join of large ones.
    joined = join_attributes(lines, customers.hint("shuffle_hash"), "customer_id")
    assert joined.columns == ["order_id", "customer_id", "customer_name"]
    found = joined.withColumn("task", F.spark_partition_id())
    guests = found.where("customer_id is null").groupBy("task").count().collect()
    assert sum(r["count"] for r in guests) == 3000 and (len(guests) == 1 or max(r["count"] for r in guests) < 1500)
    assert found.where("customer_name is null").count() == 3000
    assert found.where("customer_name = concat('c', customer_id)").count() == 1000
