"""Whiten embeddings with an exact covariance from bit-sliced cross-products.

Entries are fixed-point integers.  A task turns the bits of each dimension into
words, one row of the table per bit, and counts the bits that two planes have in
common; the counts, weighted by the planes' places, are the cross-products.
Everything stays an integer until the covariance is centred, so neither the
number of vectors nor their order changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.session import ship_package

#: An entry is floor(SCALE * value) + OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Scaled entries beyond this size count as this size.
LARGEST = 1 << 52
#: Vectors whose bits are packed together.
BLOCK = 1 << 15


class Whitening(NamedTuple):
    """Vectors fitted on, their sums per dimension, scaled components as columns, and shares of the variance."""

    n: int
    sums: list[int]
    projection: np.ndarray
    explained: np.ndarray


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return vector.isNotNull() & F.coalesce(F.forall(
        vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))), F.lit(False))


def fixed_point(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Entries as integers, one row per dimension."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.clip(np.floor(SCALE * values), -LARGEST, LARGEST)
    return np.ascontiguousarray((scaled.astype(np.int64) + OFFSET).reshape(-1, dimensions).T)


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of every dimension and of every product of two, as Python integers (upper half)."""
    least = x.min(axis=1)
    y = x - least[:, None]
    bits = [max(1, int(top).bit_length()) for top in y.max(axis=1)]
    owner = np.repeat(np.arange(len(x)), bits)
    place = np.concatenate([np.arange(b) for b in bits])
    rows = x.shape[1]
    packed = np.zeros((len(owner), -(-rows // 64) * 8), np.uint8)
    for k, (i, b) in enumerate(zip(owner, place)):
        plane = np.packbits((y[i] >> b & 1).astype(np.uint8))
        packed[k, :len(plane)] = plane
    planes = packed.view(np.uint64)
    weight = np.array([1 << int(b) for b in place], object)
    first = np.concatenate([[0], np.cumsum(bits)[:-1]])
    products = np.zeros((len(x), len(x)), object)
    for k, i in enumerate(owner):
        common = np.bitwise_count(planes[k] & planes[k:]).sum(axis=1, dtype=np.int64).astype(object)
        common *= weight[k:] * weight[k]
        # Two different planes of one dimension meet in both orders.
        common[1:first[i] + bits[i] - k] *= 2
        products[i, i:] += np.add.reduceat(common, np.maximum(first[i:] - k, 0))
    sums = np.add.reduceat(np.bitwise_count(planes).sum(axis=1, dtype=np.int64).astype(object) * weight, first)
    low = least.astype(object)
    products = products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)
    return sums + rows * low, products


def fit_whitening(vectors: DataFrame, column: str, components: int = 8) -> Whitening | None:
    """Components of the vectors' covariance (divisor n), by falling variance.

    Vectors that are NULL or hold entries that are NULL or not finite are left
    out, and so are those of another length than most have (of lengths that are
    equally common, the longest counts).  Directions without variance are no
    components, so fewer than asked for may come back.  None if no vector is
    left.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(column).alias("vector")).where(usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().where("size > 0")
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    dimensions, n = common["size"], common["count"]

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, products = np.zeros(dimensions, object), np.zeros((dimensions, dimensions), object)
        some = False
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                s, p = cross_products(fixed_point(batch.column("vector").slice(at, BLOCK), dimensions))
                sums, products, some = sums + s, products + p, True
        if some:
            i, j = np.triu_indices(dimensions)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([np.full(dimensions, -1), i]), pa.int32()),
                pa.array(np.concatenate([np.arange(dimensions), j]), pa.int32()),
                pa.array([Decimal(int(v)) for v in (*sums, *products[i, j])], pa.decimal128(38, 0)),
            ], names=["i", "j", "total"])

    totals = (rows.where(F.size("vector") == dimensions).mapInArrow(scatter, "i int, j int, total decimal(38,0)")
              .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    sums, products = [0] * dimensions, {}
    for row in totals:
        if row.i < 0:
            sums[row.j] = int(row.total)
        else:
            products[row.i, row.j] = int(row.total)
    covariance = np.zeros((dimensions, dimensions))
    for (i, j), total in products.items():
        covariance[i, j] = covariance[j, i] = (n * total - sums[i] * sums[j]) / (n * n)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    spread = variances > max(variances[0], 0) * dimensions * np.finfo(float).eps
    variances, directions = variances[spread], directions[:, spread]
    return Whitening(n, sums, directions / np.sqrt(variances), variances / max(np.trace(covariance), 1e-300))


def whiten(vectors: DataFrame, column: str, model: Whitening | None) -> DataFrame:
    """Vectors along the model's components, each scaled to a variance of one.

    Returns the other columns of ``vectors``, with deviation (decimal: sum over
    dimensions of (n * entry - sum) squared, exact) and whitened (array of
    double, one per component); columns of these names are replaced.  Vectors
    that ``fit_whitening`` leaves out are dropped; without a model, all are.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    others = [F.col(f"`{c}`") for c in vectors.columns if c not in (column, "deviation", "whitened")]
    rows = vectors.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), F.col(column).alias("vector"))
    n, sums, projection, _ = model or Whitening(0, [], np.zeros((0, 0)), np.zeros(0))
    rows = rows.where(usable(F.col("vector")) & (F.size("vector") == len(sums)) & F.lit(n > 0))
    shared = spark.sparkContext.broadcast(projection)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = fixed_point(batch.column("vector"), len(sums)).T
            reach = n * (float(np.abs(x).max()) + 1) + max(map(abs, sums))
            exact = x if reach * reach * len(sums) < 1 << 62 else x.astype(object)
            centred = exact * n - np.array(sums, exact.dtype)
            deviation = (centred * centred).sum(axis=1)
            scores = (centred / n).astype(np.float64) @ shared.value
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0)),
                pa.array(list(scores), pa.list_(pa.float64())),
            ], names=["row", "deviation", "whitened"])

    schema = T.StructType([rows.schema["row"], T.StructField("deviation", T.DecimalType(38, 0)),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    found = rows.mapInArrow(project, schema)
    return found.select(*[F.col("row").getField(c).alias(c) for c in vectors.columns
                          if c not in (column, "deviation", "whitened")], "deviation", "whitened")


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest difference between the covariance of ``whitened`` vectors and the identity."""
    pairs = [(a, b) for a in range(components) for b in range(a, components)]
    if not pairs:
        return 0.0
    found = whitened.agg(*[F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]) for a, b in pairs]).first()
    return max(abs(value - (a == b)) for value, (a, b) in zip(found, pairs))
