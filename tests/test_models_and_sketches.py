"""Laws of the approximate views, the ranking helper, the models and the
report texts, checked against brute-force computations."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from shopflow.functions.ranking import count_above, count_below, ordered_prefix
from shopflow.operators import approx as AP
from shopflow.operators import reporting as RP
from shopflow.plans import analytics as A


@pytest.fixture(scope="module")
def cur(spark):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return A.sales(spark, root).toPandas(), root


def test_ordered_prefix_matches_brute_force(spark):
    rnd = random.Random(3)
    vals = [rnd.choice([1, 2, 2, 3, 5, 8, 8, 8, 13]) + rnd.random() * (i % 3 == 0) for i in range(500)]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "id long, v double")
    out = ordered_prefix(df, -F.col("v"), tiebreak=[F.col("id")], sums={"prior": F.col("v")}, buckets=7).toPandas()
    ref = pd.DataFrame({"id": range(500), "v": vals}).sort_values(["v", "id"], ascending=[False, True])
    ref["rank"] = range(1, 501)
    ref["prior"] = ref["v"].cumsum() - ref["v"]
    m = out.merge(ref, on="id")
    assert (m["_rank"] == m["rank"]).all()
    assert np.allclose(m["prior_x"], m["prior_y"])
    below = count_below(df, "v", "n_below", buckets=5).toPandas()
    above = count_above(df, "v", "n_above", buckets=5).toPandas()
    arr = np.array(vals)
    assert all(r.n_below == (arr < r.v).sum() for r in below.itertuples())
    assert all(r.n_above == (arr > r.v).sum() for r in above.itertuples())


def test_approx_views_stay_within_their_bounds(spark, cur):
    pdf, root = cur
    pdf["period"] = pdf["sale_ts"].dt.to_period("M").dt.start_time.dt.date
    exact = pdf.groupby("period")["customer_id"].nunique()
    got = A.approx_distinct_customers_monthly(spark, root).toPandas().set_index("period")
    for period, n in exact.items():
        assert abs(got.loc[period, "approx_customers"] - n) <= 0.05 * n
    orders = pdf.groupby(["store_id", "order_id"])["net_amount"].sum().astype(float).reset_index()
    q = A.approx_order_value_quantiles(spark, root).toPandas().set_index("store_id")
    for store, grp in orders.groupby("store_id"):
        v = np.sort(grp["net_amount"].to_numpy())
        n = len(v)
        for qq, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = np.nonzero(np.isclose(v, q.loc[store, col]))[0] + 1
            assert any(abs(r - qq * n) <= 0.01 * n + 1 for r in ranks)
    top = A.approx_top_products(spark, root).toPandas().set_index("product_id")["est_lines"]
    counts = pdf.groupby("product_id").size()
    n = len(pdf)
    assert set(counts[counts >= 0.002 * n].index) <= set(top.index)
    assert not set(counts[counts < 0.0015 * n].index) & set(top.index)


def test_sample_is_reproducible_and_stratified(spark, cur):
    pdf, root = cur
    s1 = A.sample_sales_by_store(spark, root)
    keys = {(r.order_id, r.line_no) for r in s1.select("order_id", "line_no").collect()}
    assert keys == {(r.order_id, r.line_no) for r in A.sample_sales_by_store(spark, root).collect()}
    other = AP.sample_sales_by_store(A.sales(spark, root), seed=99)
    assert keys != {(r.order_id, r.line_no) for r in other.collect()}
    got = s1.groupBy("store_id").count().toPandas().set_index("store_id")["count"]
    for store, n in pdf.groupby("store_id").size().items():
        assert abs(got.get(store, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_kmeans_laws(spark, cur):
    _, root = cur
    seg = A.customer_segments_kmeans(spark, root).toPandas()
    feats = ["f_recency", "f_frequency", "f_monetary"]
    assert sorted(seg["segment"].unique()) == [0, 1, 2, 3, 4]
    cent = seg.groupby("segment")[feats].mean()
    d = ((seg[feats].to_numpy()[:, None, :] - cent.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(seg)), [list(cent.index).index(s) for s in seg["segment"]]]
    assert (own <= d.min(axis=1) * (1 + 1e-6) + 1e-12).all()
    assert np.allclose(seg[feats].mean(), 0, atol=1e-9)


def test_return_risk_auc(spark, cur):
    _, root = cur
    scored = A.return_risk_model(spark, root)
    labels = A.returns(spark, root).select("order_id", "line_no").distinct().withColumn("label", F.lit(1.0))
    j = scored.join(labels, ["order_id", "line_no"], "left").fillna(0.0, ["label"])
    assert j.where((F.col("return_probability") < 0) | (F.col("return_probability") > 1)).count() == 0
    n_scored = A.sales(spark, root).where(F.col("sale_ts") >= F.lit(dt.datetime(2024, 7, 1))).count()
    assert scored.count() == n_scored
    auc = BinaryClassificationEvaluator(rawPredictionCol="return_probability", labelCol="label").evaluate(j)
    assert auc >= 0.60


def test_return_risk_prepares_its_lines_once(spark, cur, monkeypatch):
    fitted, fit = [], StringIndexer._fit
    monkeypatch.setattr(StringIndexer, "_fit", lambda self, lines: fitted.append(1) or fit(self, lines))
    A.return_risk_model(spark, cur[1])
    assert len(fitted) == 1


def test_report_text_rounding(spark):
    kpis = spark.createDataFrame(
        [(dt.date(2024, 1, 2), 3, 2, 8, "10.005", None, 1, "0.0000", "10.0050", None)],
        "day date, n_orders long, n_customers long, units long, revenue string, avg_order_value double, "
        "returned_units long, refunds string, net_revenue string, return_rate double",
    ).withColumn("revenue", F.col("revenue").cast("decimal(38,4)")).withColumn(
        "refunds", F.col("refunds").cast("decimal(38,4)")).withColumn("net_revenue", F.col("net_revenue").cast("decimal(38,4)"))
    row = RP.report_summaries(kpis).first()
    assert row.subject == "Daily sales report 2024-01-02"
    for part in ("Orders: 3", "Revenue: 10.01", "Average order value: 3.34", "Return rate: 12.5%", "Refunds: 0.00"):
        assert part in row.body


def test_daily_report_fills_gaps(spark):
    kpis = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 2, 2, 4, 10.0, 1, 2.0), (dt.date(2024, 1, 3), 1, 1, 1, 5.0, 0, 0.0)],
        "day date, n_orders long, n_customers long, units long, revenue double, returned_units long, refunds double")
    kpis = (kpis.withColumn("revenue", F.col("revenue").cast("decimal(38,4)"))
            .withColumn("refunds", F.col("refunds").cast("decimal(38,4)"))
            .withColumn("net_revenue", (F.col("revenue") - F.col("refunds")).cast("decimal(38,4)"))
            .withColumn("avg_order_value", F.col("revenue") / F.col("n_orders"))
            .withColumn("return_rate", F.col("returned_units") / F.col("units")))
    rep = {(r.day.day, r.metric): r for r in RP.daily_report(kpis).collect()}
    assert len(rep) == 27
    assert rep[(2, "units")].value == 0 and rep[(2, "units")].previous_value == 4
    assert rep[(2, "avg_order_value")].value is None
    assert rep[(1, "units")].previous_value is None
    assert rep[(3, "units")].growth is None and rep[(2, "revenue")].growth == -1


def read_products(spark, root):
    from shopflow.sources.tables import read_table
    return read_table(spark, root, "dim_product")


def read_stores(spark, root):
    from shopflow.sources.tables import read_table
    return read_table(spark, root, "dim_store")


def read_dates(spark, root):
    from shopflow.sources.tables import read_table
    return read_table(spark, root, "dim_date")


def test_every_email_states_its_day_figures(spark, cur):
    from decimal import ROUND_HALF_UP, Decimal

    _, root = cur
    from shopflow.plans import reports

    kpis = {r.day: r for r in A.daily_kpis(spark, root).collect()}
    mails = reports.report_summaries(spark, root).collect()
    assert len(mails) == len(kpis)
    for m in mails:
        k = kpis[m.day]
        assert m.subject == f"Daily sales report {m.day:%Y-%m-%d}"
        cents = Decimal(k.revenue).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert f"Revenue: {cents}" in m.body and f"Orders: {k.n_orders}" in m.body
        if k.units:
            pct = (Decimal(k.returned_units) * 100 / Decimal(k.units)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
            assert f"Return rate: {pct}%" in m.body
        else:
            assert "Return rate: n/a" in m.body
