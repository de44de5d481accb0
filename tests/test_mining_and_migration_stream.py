"""Basket mining against brute-force enumeration, and the incremental
migration against the batch migration after stops and restarts."""

import itertools
import math
import os
from collections import Counter

import pytest
from shopflow.plans import analytics, streams


@pytest.fixture(scope="module")
def baskets(spark, sf0001):
    rows = analytics.sales(spark, sf0001).select("order_id", "product_id").distinct().collect()
    out = {}
    for r in rows:
        out.setdefault(r.order_id, set()).add(r.product_id)
    return out


def brute_itemsets(baskets, min_count):
    counts = Counter()
    for items in baskets.values():
        s = sorted(items)
        for k in range(1, len(s) + 1):
            for combo in itertools.combinations(s, k):
                counts[combo] += 1
    return {k: v for k, v in counts.items() if v >= min_count}


def test_frequent_itemsets_and_rules(spark, sf0001, baskets):
    n = len(baskets)
    min_count = max(2, math.ceil(0.001 * n))
    want = brute_itemsets(baskets, min_count)
    got = {tuple(r["items"]): r for r in analytics.frequent_itemsets(spark, sf0001).collect()}
    assert set(got) == set(want)
    assert all(got[k].n_orders == v and got[k].size == len(k) and abs(got[k].support - v / n) < 1e-12
               for k, v in want.items())
    rules = {(tuple(r.antecedent), r.consequent): r for r in analytics.association_rules(spark, sf0001).collect()}
    expected = {}
    for items, c in want.items():
        if len(items) < 2:
            continue
        for y in items:
            ante = tuple(x for x in items if x != y)
            conf = c / want[ante]
            if conf >= 0.1:
                expected[(ante, y)] = (c / n, conf, conf / (want[(y,)] / n))
    assert set(rules) == set(expected)
    for key, (sup, conf, lift) in expected.items():
        r = rules[key]
        assert abs(r.support - sup) < 1e-12 and abs(r.confidence - conf) < 1e-12 and abs(r.lift - lift) < 1e-9


def test_market_basket_pairs(spark, sf0001, baskets):
    n = len(baskets)
    want = {k: v for k, v in brute_itemsets(baskets, 3).items() if len(k) == 2}
    single = Counter(p for items in baskets.values() for p in items)
    got = {(r.product_a, r.product_b): r for r in analytics.market_basket_pairs(spark, sf0001).collect()}
    assert set(got) == set(want)
    for (a, b), c in want.items():
        assert got[(a, b)].pair_orders == c
        assert abs(got[(a, b)].lift - (c / n) / ((single[a] / n) * (single[b] / n))) < 1e-9


def test_rerun_in_a_later_batch_replaces_the_run(spark, sf0001, tmp_path):
    """Made-up fetch log: a run lands a sales export, then a rerun in the
    same second arrives in a later file; the rerun's rows replace the run's
    rows, also when the rerun's export failed and leaves nothing."""
    import datetime as dt

    header = "order_id,line_no,customer_id,product_id,store_id,sale_date,quantity,gross_amount,net_amount\n"
    first = (header + "1,1,,5,9,2024-01-02,1,1.00,1.0000\n2,1,,5,9,2024-01-02,1,1.00,1.0000\n").encode()
    rerun = (header + "3,1,,5,9,2024-01-02,1,1.00,1.0000\n").encode()
    schema = ("run_ts timestamp_ntz, source_order int, url string, status_code int, body binary, "
              "transport_error string, elapsed_ms int")
    url = "https://h.example.test/fact_sales.csv"
    t0 = dt.datetime(2024, 1, 2, 3, 4, 5, 100)
    t1 = dt.datetime(2024, 1, 2, 3, 4, 5, 900)
    t2 = dt.datetime(2024, 1, 3, 3, 4, 5)
    batches = [
        [(t0, 5, url, 200, first, None, 1), (t2, 5, url, 200, first, None, 1)],
        [(t1, 5, url, 200, rerun, None, 1), (dt.datetime(2024, 1, 3, 3, 4, 5, 500), 5, url, 404, b"", None, 1)],
    ]
    feed = tmp_path / "feed"
    out = str(tmp_path / "out")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"p{i}"))
        feed.mkdir(exist_ok=True)
        for f in os.listdir(tmp_path / f"p{i}"):
            if f.endswith(".parquet"):
                os.link(tmp_path / f"p{i}" / f, feed / f"p{i}.parquet")
        got = streams.incremental_migrate(spark, sf0001, source=str(feed), out=out)
    rows = sorted((r.run_id, r.order_id) for r in got.collect())
    assert rows == [("2024-01-02_03-04-05", 3)]
