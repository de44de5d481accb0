"""Find the 64-bit keys that documents share, without a row per key.

Fingerprints of passages are about as many as the words of the corpus, so
they travel packed: each task sends one binary row per target partition.
Keys that many documents share are settled where they are read: of all
documents in a slice that have a key, only the smallest id is sent on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.arrow_text import slices, utf8

#: Bytes of text whose keys are looked at together.
SLICE = 2 << 20
#: From the bytes and offsets of some texts: keys, and the index of the text that each is from.
Extract = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _packed(target: np.ndarray, docs: np.ndarray, keys: np.ndarray, n: int, kind: int = 0) -> list[tuple]:
    """One row for each of ``n`` target partitions that gets any keys."""
    # By target, then by document: repeated ids compress well.
    order = np.lexsort((docs, target))
    docs, keys = docs[order], keys[order]
    cuts = np.searchsorted(target[order], np.arange(n + 1))
    return [(t, kind, docs[a:b].tobytes(), keys[a:b].tobytes())
            for t, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
        names=["target", "kind", "docs", "keys"])


def _firsts(docs: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents and keys in the order of (key, document), and the place where each one's key begins."""
    order = np.lexsort((docs, keys))
    docs, keys = docs[order], keys[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return docs, keys, np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))


def shared_keys(documents: DataFrame, extract: Extract, earlier_only: bool) -> DataFrame:
    """For each document, those of its keys that another document has as well.

    With ``earlier_only``, only documents with a smaller doc_id count.  Returns
    doc_id and keys (binary: 64-bit unsigned values one after
    another), one row per document that has any.  Rows without a doc_id take
    no part.

    Answers travel packed as well: one row per pair of partitions, which only
    the last step splits by document.
    """
    spark = documents.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.filter(batch.column("doc_id").is_valid()), size=SLICE):
                keys, at = extract(*utf8(part.column("text")))
                docs, keys, least = _firsts(part.column("doc_id").to_numpy()[at], keys)
                own = least == np.arange(len(keys))
                later = docs > docs[least]
                common = np.zeros(len(keys), bool)
                common[least[later]] = True
                # Three kinds of rows: alone here with its key, first of several here, and known to come later.
                kind = np.where(own, common.astype(np.int32), np.where(later, 2, 3))
                target = np.where(own, keys % np.uint64(n), docs.astype(np.uint64) % np.uint64(n)).astype(np.int32)
                rows = [row for k in range(3) for row in
                        _packed(target[kind == k], docs[kind == k], keys[kind == k], n, k)]
                if rows:
                    yield _batch(rows)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, keys, common = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
        known = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for batch in batches:
            for kind, d, k in zip(*(batch.column(c).to_pylist() for c in ("kind", "docs", "keys"))):
                d, k = np.frombuffer(d, np.int64), np.frombuffer(k, np.uint64)
                if kind == 2:
                    known.append((d, k))
                else:
                    docs.append(d)
                    keys.append(k)
                    common.append(np.full(len(k), kind == 1))
        docs, keys, common = map(np.concatenate, (docs, keys, common))
        order = np.lexsort((docs, keys))
        d, k, least = _firsts(docs, keys)
        chosen = d > d[least]
        if not earlier_only:
            several = common[order]
            several[least[chosen]] = True
            chosen |= several
        d, k = (np.concatenate([found, *more]) for found, more in zip((d[chosen], k[chosen]), zip(*known)))
        rows = _packed((d.astype(np.uint64) % np.uint64(n)).astype(np.int32), d, k, n)
        if rows:
            yield _batch(rows)

    def deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.frombuffer(d, np.int64), np.frombuffer(k, np.uint64)) for batch in batches
                 for d, k in zip(batch.column("docs").to_pylist(), batch.column("keys").to_pylist())]
        if parts:
            docs, keys = map(np.concatenate, zip(*parts))
            order = np.argsort(docs, kind="stable")
            docs, keys = docs[order], keys[order]
            ids, starts = np.unique(docs, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()),
                 pa.array([keys[a:b].tobytes() for a, b in zip(starts, np.append(starts[1:], len(docs)))], pa.binary())],
                names=["doc_id", "keys"])

    schema = "target int, kind int, docs binary, keys binary"
    packed = documents.select("doc_id", "text").mapInArrow(send, schema)
    settled = packed.repartitionById(n, F.col("target")).mapInArrow(settle, schema)
    return settled.repartitionById(n, F.col("target")).select("docs", "keys").mapInArrow(
        deliver, "doc_id long, keys binary")
