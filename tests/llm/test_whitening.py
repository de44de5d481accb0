"""Whitened embeddings against plain integer arithmetic, on vectors made up for the tests."""

import math

import numpy as np
from pyspark.sql import functions as F

from shopflow.llm.whitening import cross_products, fit_whitening, identity_error, whiten

SCHEMA = "vec_id long, vector array<float>, deviation string, row int"


def test_cross_products_are_exact():
    rng = np.random.default_rng(0)
    for dimensions, n, top in ((3, 70, 5), (5, 1000, 2000), (2, 1, 9), (4, 130, 1 << 50)):
        x = rng.integers(-top, top, (dimensions, n))
        sums, products = cross_products(x)
        exact = x.astype(object)
        upper = np.triu_indices(dimensions)
        assert (sums == exact.sum(axis=1)).all()
        assert (products[upper] == (exact @ exact.T)[upper]).all()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    mixed = rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6))
    vectors = [v.tolist() for v in mixed] + [mixed[0].tolist()] * 300
    odd = [None, [None] + [0.0] * 5, [math.nan] * 6, [math.inf] + [0.0] * 5, [], [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, "x", 7) for i, v in enumerate(vectors + odd)] + [(None, vectors[1], "x", 7)],
                                  SCHEMA).repartition(5)
    model = fit_whitening(table, "vector", components=4)
    found = whiten(table, "vector", model)
    assert found.columns == ["vec_id", "row", "deviation", "whitened"]
    rows = {r.vec_id: r for r in found.collect()}
    assert len(rows) == found.count() == 1001 == model.n

    x = [[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for v in [*vectors, vectors[1]]]
    sums = [sum(column) for column in zip(*x)]
    assert model.sums == sums
    for i in range(0, 1000, 37):
        assert rows[i].deviation == sum((1001 * c - s) ** 2 for c, s in zip(x[i], sums))
    variances, directions = np.linalg.eigh(np.cov(np.array(x, float).T, bias=True))
    assert np.allclose(model.explained, variances[::-1][:4] / variances.sum(), rtol=1e-9)
    scores = (np.array(x[:1000]) - np.array(sums) / 1001) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    got = np.array([rows[i].whitened for i in range(1000)])
    assert np.allclose(np.abs(got), np.abs(scores), atol=1e-8)
    assert identity_error(found, 4) < 1e-9


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "x", 7), (2, [2.0, 1.0], "x", 7)], SCHEMA)
    model = fit_whitening(table, "vector")
    assert np.allclose([abs(r.whitened[0]) for r in whiten(table, "vector", model).collect()], 1)
    alike = table.withColumn("vector", F.array(F.lit(3.0).cast("float")))
    assert [r.whitened for r in whiten(alike, "vector", fit_whitening(alike, "vector")).collect()] == [[], []]
    for nothing in (table.limit(0), table.withColumn("vector", F.lit(None).cast("array<float>"))):
        model = fit_whitening(nothing, "vector")
        assert model is None and whiten(nothing, "vector", model).count() == 0
        assert identity_error(whiten(nothing, "vector", model), 0) == 0


def test_entries_far_out(spark):
    """Deviations too large for a long are still exact."""
    table = spark.createDataFrame([(i, [1e9 * i, 1.0], "x", 7) for i in range(100)], SCHEMA)
    row = whiten(table, "vector", fit_whitening(table, "vector")).where("vec_id = 99").first()
    x = [math.floor(1024 * float(np.float32(1e9 * i))) + 100_000 for i in range(100)]
    assert row.deviation == (100 * x[99] - sum(x)) ** 2 and len(row.whitened) == 1
