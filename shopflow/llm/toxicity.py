"""Score texts for toxicity with classifiers learned from positive and unlabelled examples.

Labels name some toxic documents; anything else may be toxic too.  So the
classifiers never take an unlabelled document as a clean one.  They minimise
the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator" (2017), which takes the share of toxic documents
(the class prior) out of the loss on the unlabelled ones and turns back where
that loss would fall below zero.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import ship_package

#: Features are hashed to so many values, a power of two.
BUCKETS = 1 << 20
#: Words whose features a worker remembers.
REMEMBERED = 400_000
_WORD = re.compile(r"[^\W\d_]+")


class ToxicityModel(NamedTuple):
    """Weights of the features that matter, averaged over the classifiers, and the score's intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def word_features(word: str) -> tuple[int, ...]:
    """The word itself, and its beginnings: inflected forms share them."""
    data = word.encode()
    parts = {b"=" + data} | {word[:n].encode() for n in (4, 5, 6) if len(word) >= n}
    return tuple(zlib.crc32(p) & (BUCKETS - 1) for p in parts)


def _softplus_slope(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(rows: np.ndarray, columns: np.ndarray, positive: np.ndarray, prior: float, size: int,
         steps: int = 700, rate: float = 0.05, penalty: float = 4e-4) -> np.ndarray:
    """Weights, and the bias last, of one logistic classifier; entries (rows, columns) are the features present."""
    weights, bias = np.zeros(size), 0.0
    moment, scale = np.zeros(size + 1), np.zeros(size + 1)
    n_pos, n_unl = positive.sum(), (~positive).sum()
    for step in range(1, steps + 1):
        z = np.bincount(rows, weights[columns], len(positive)) + bias
        loss_negative = np.logaddexp(0, z)
        rest = loss_negative[~positive].mean() - prior * loss_negative[positive].mean()
        slope = _softplus_slope(z)
        away = np.where(positive, -prior / n_pos, 1 / n_unl) * slope
        if rest >= 0:
            pull = np.where(positive, prior / n_pos * (slope - 1), 0) + away
        else:
            pull = -away
        gradient = np.append(np.bincount(columns, pull[rows], size) + penalty * weights, pull.sum())
        moment = 0.9 * moment + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient ** 2
        move = rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
        weights -= move[:-1]
        bias -= move[-1]
    return np.append(weights, bias)


def train_toxicity_model(documents: DataFrame, labels: DataFrame, positives: int = 3_000, unlabelled: int = 6_000,
                         features: int = 4_096, classifiers: int = 3) -> ToxicityModel:
    """Learn from at most ``positives`` toxic documents and ``unlabelled`` ones of any kind.

    ``labels`` (doc_id, toxic) marks some of ``documents``; with rows that
    disagree, one mark is enough.  The class prior is the share of toxic ones
    among labelled documents.  Both samples are taken by the hash of doc_id.
    Features that are clearly more frequent in toxic documents than in the
    unlabelled are kept, at most ``features``; each of the ``classifiers``
    learns from a random draw of the samples.  Without any toxic document the
    model gives every text the score of the prior.
    """
    ship_package(documents.sparkSession)
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = marks.agg(F.avg((F.col("toxic") > 0).cast("int"))).first()[0]
    prior = float(np.clip(share if share is not None else 0.05, 0.001, 0.9))
    order = F.xxhash64("doc_id", F.lit(7))
    chosen = (marks.where("toxic > 0").select("doc_id").orderBy(order).limit(positives).withColumn("positive", F.lit(True))
              .unionByName(documents.where("doc_id is not null").select("doc_id").distinct().orderBy(order)
                           .limit(unlabelled).withColumn("positive", F.lit(False))))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(np.array([f for w in set(_WORD.findall((t.as_py() or "").lower()))
                                         for f in word_features(w)], np.uint32)).tobytes()
                     for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("positive"), pa.array(found, pa.binary())],
                                             names=["positive", "features"])

    # The sample's size is bounded by the two parameters.
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("positive", "text")
            .mapInArrow(extract, "positive boolean, features binary").collect())
    positive = np.array([r.positive for r in rows], bool)
    base = float(np.log(prior / (1 - prior)))
    if not positive.any() or positive.all():
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), base)
    present = [np.frombuffer(r.features, np.uint32) for r in rows]
    at = np.repeat(np.arange(len(rows)), [len(p) for p in present])
    feature = np.concatenate(present).astype(np.int64)
    n_pos, n_unl = positive.sum(), (~positive).sum()
    in_pos = np.bincount(feature[positive[at]], minlength=BUCKETS)
    in_unl = np.bincount(feature[~positive[at]], minlength=BUCKETS)
    # Toxic documents among the unlabelled have the feature as well; what they account for is taken out.
    rest = np.maximum(in_unl / n_unl - prior * in_pos / n_pos, 0) / (1 - prior)
    pooled = (in_pos + 1) / (n_pos + n_unl) + rest
    lift = (in_pos / n_pos - rest) / np.sqrt(pooled / n_pos + pooled / n_unl)
    kept = np.argsort(-lift, kind="stable")[:features]
    kept = np.sort(kept[(lift[kept] > 4) & (in_pos[kept] >= max(3, n_pos / 200)) & (in_pos[kept] / n_pos > 5 * rest[kept])])
    column = np.searchsorted(kept, feature)
    known = (column < len(kept)) & (kept[np.minimum(column, len(kept) - 1)] == feature) if len(kept) else column < 0
    at, column = at[known], column[known]

    random = np.random.default_rng(0)
    fitted = []
    for _ in range(classifiers):
        draw = np.concatenate([random.choice(np.flatnonzero(positive), n_pos),
                               random.choice(np.flatnonzero(~positive), n_unl)])
        entries = [column[np.searchsorted(at, i):np.searchsorted(at, i, "right")] for i in draw]
        fitted.append(_fit(np.repeat(np.arange(len(draw)), [len(e) for e in entries]), np.concatenate(entries),
                           positive[draw], prior, len(kept)))
    mean = np.mean(fitted, axis=0)
    return ToxicityModel(kept, mean[:-1], float(mean[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Score every whole text from 0 to 1; only the text counts.

    Returns doc_id, score and predicted (1 from ``threshold`` on), one row per
    row of ``documents``.  A NULL text, and one without words, scores as one
    without any telling word.
    """
    ship_package(documents.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = dict(zip(model.features.tolist(), model.weights.tolist()))
        telling: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                found = set()
                for word in set(_WORD.findall((text.as_py() or "").lower())):
                    features = telling.get(word)
                    if features is None:
                        features = tuple(f for f in word_features(word) if f in weight)
                        if len(telling) >= REMEMBERED:
                            telling.clear()
                        telling[word] = features
                    found.update(features)
                scores.append(model.intercept + sum(weight[f] for f in sorted(found)))
            value = _softplus_slope(np.array(scores))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(value), pa.array((value >= threshold).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    ids = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {ids}, score double, predicted int")
