"""Remove byte strings that earlier documents have, by suffix arrays over shards.

Of every string of the given length the smallest 16-byte hash is its anchor, so
equal strings have equal anchors.  Text around anchors that several documents
share is dealt to shards by anchor; equal strings meet in one shard whatever
document they are in.  A shard sorts its suffixes once, and neighbours with a
common prefix of the full length show which strings are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.arrow_text import mix, slices, utf8
from shopflow.llm.shared_keys import shared_keys
from shopflow.llm.suffix_sort import common_prefixes_reach, suffix_array
from shopflow.session import ship_package

GRAM = 16
#: Bytes whose suffixes are sorted together, but for longer text around one anchor.
SHARD_BYTES = 1 << 20


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one anchor: the anchor, its text, and the first and last start."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.astype(np.uint64), none, none, none
    grams, size = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while size < GRAM:
        grams = grams[:-size] * np.uint64(0xD6E8FEB86659FD93 + 2 * size) + grams[size:]
        grams ^= grams >> np.uint64(32)
        size *= 2
    least, size, window = mix(grams), 1, length - GRAM + 1
    while 2 * size <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < window:
        least = np.minimum(least[:size - window], least[window - size:])
    whole = np.zeros(len(least) + 1, np.int8)
    lengths = np.diff(offsets)
    has = lengths >= length
    np.add.at(whole, offsets[:-1][has], 1)
    np.subtract.at(whole, offsets[1:][has] - length + 1, 1)
    inside = np.cumsum(whole[:-1]) > 0
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    text = np.searchsorted(offsets, first, "right") - 1
    last = np.minimum(np.append(first[1:], len(least)), offsets[text + 1] - length + 1) - 1
    return least[first], text, first, last


def _repeated_runs(docs: np.ndarray, contexts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of distinct contexts that lie in strings a smaller document has too: context, from and to."""
    sizes = np.array([len(c) for c in contexts])
    joined = np.frombuffer(b"".join(contexts), np.uint8)
    text = np.ones(len(joined) + len(contexts) + 1, np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    text[np.arange(len(joined)) + np.repeat(np.arange(len(contexts)), sizes)] = joined + np.int64(2)
    text[-1] = 0
    context = np.repeat(np.arange(len(contexts) + 1), np.append(sizes + 1, 1))
    whole = np.arange(len(text)) + length <= np.append(starts + sizes, 0)[context]
    array = suffix_array(text)
    reach = common_prefixes_reach(text, array, length)
    array = array[whole[array]]
    owner = docs[context[array]]
    groups = np.flatnonzero(~reach[array])
    least = np.repeat(np.minimum.reduceat(owner, groups), np.diff(np.append(groups, len(array))))
    earlier = np.zeros(len(text), np.int8)
    earlier[array] = least < owner
    # The last strings of a context are not whole, so a run never reaches into the next.
    first, end = np.flatnonzero(np.diff(earlier, prepend=0, append=0)).reshape(-1, 2).T
    return context[first], first - starts[context[first]], end - 1 + length - starts[context[first]]


def _spans(contexts: list[bytes], context: np.ndarray, docs: np.ndarray, starts: np.ndarray,
           length: int) -> pa.RecordBatch:
    """Byte ranges to remove by document; each place is a context with its document and start."""
    least = np.full(len(contexts), np.iinfo(np.int64).max)
    np.minimum.at(least, context, docs)
    owner, first, end = _repeated_runs(least, contexts, length)
    sizes = np.array([len(c) for c in contexts])
    own = docs == least[context]
    # The smallest document with a context loses the runs found in it, every other one all of it.
    runs = np.searchsorted(owner, np.arange(len(contexts) + 1))
    n = np.diff(runs)[context[own]]
    run = np.repeat(runs[context[own]], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    doc = np.concatenate([np.repeat(docs[own], n), docs[~own]])
    base = np.concatenate([np.repeat(starts[own], n), starts[~own]])
    span = np.stack([base + np.concatenate([first[run], np.zeros((~own).sum(), np.int64)]),
                     base + np.concatenate([end[run], sizes[context[~own]]])], axis=1)
    order = np.argsort(doc, kind="stable")
    doc, span = doc[order], span[order]
    ids, cuts = np.unique(doc, return_index=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()),
         pa.array([span[a:b].tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(doc)))], pa.binary())],
        names=["doc_id", "spans"])


def remove_repeated_substrings(documents: DataFrame, length: int = 50) -> DataFrame:
    """Take out every byte that lies in a string of ``length`` bytes that also starts in a smaller doc_id.

    Texts are UTF-8 bytes; strings never reach over two documents and are
    judged on the input.  Returns doc_id, n_bytes, n_removed, n_spans (removed
    runs) and kept (the remaining bytes, as cuts may fall inside a character),
    one row per row of ``documents``.  A NULL text is empty.  Rows without a
    doc_id are kept whole and count for no other; rows that repeat a doc_id
    count as one document whose texts do not touch each other, and each loses
    what is found in any of them at the same place.
    """
    if length < 2 * GRAM:
        raise ValueError(f"strings have at least {2 * GRAM} bytes")
    spark = documents.sparkSession
    ship_package(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Whole copies of an earlier document are gone without a look at their strings.
    digests = texts.where((F.octet_length("text") >= length) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.md5(F.col("text").cast("binary")).alias("digest"))
    copies = (digests.join(digests.groupBy("digest").agg(F.min("doc_id").alias("first")), "digest")
              .where("doc_id > first").groupBy("doc_id").agg(F.collect_set("digest").alias("copies")))

    def extract(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key, text, _, _ = anchors(data, offsets, length)
        return key, text

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = utf8(part.column("text"))
                key, text, first, last = anchors(data, offsets, length)
                known = [np.frombuffer(k or b"", np.uint64) for k in part.column("keys").to_pylist()]
                cuts = np.searchsorted(text, np.arange(len(offsets)))
                chosen = np.concatenate([a + np.flatnonzero(np.isin(key[a:b], k))
                                         for a, b, k in zip(cuts[:-1], cuts[1:], known)] or [cuts[:0]]).astype(np.int64)
                ids, raw = part.column("doc_id").fill_null(-1).to_numpy(), data.tobytes()
                target = (key[chosen] % np.uint64(n)).astype(np.int32)
                chosen = chosen[np.argsort(target, kind="stable")]
                if len(chosen):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.sort(target)), pa.array(key[chosen].view(np.int64)), pa.array(ids[text[chosen]]),
                        pa.array(first[chosen] - offsets[text[chosen]]),
                        pa.array([raw[a:b + length] for a, b in zip(first[chosen], last[chosen])], pa.binary()),
                    ], names=["target", "anchor", "doc_id", "start", "context"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number: dict[bytes, int] = {}
        places: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        size = 0

        def spans() -> pa.RecordBatch:
            return _spans(list(number), *map(np.concatenate, zip(*places)), length)

        for batch in batches:
            anchor, docs, starts = (batch.column(c).to_numpy() for c in ("anchor", "doc_id", "start"))
            contexts = batch.column("context").to_pylist()
            ends = np.cumsum([len(c) for c in contexts])
            cuts = np.append(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, len(anchor))
            at = 0
            while at < len(anchor):
                # Fill the shard up to the next change of anchor after its limit, or the end of the batch.
                full = np.searchsorted(ends, (ends[at - 1] if at else 0) + max(0, SHARD_BYTES - size))
                to = int(cuts[min(np.searchsorted(cuts, max(full, at + 1)), len(cuts) - 1)])
                places.append((np.array([number.setdefault(c, len(number)) for c in contexts[at:to]]),
                               docs[at:to], starts[at:to]))
                size += int(ends[to - 1] - (ends[at - 1] if at else 0))
                at = to
                if size > SHARD_BYTES and at < len(anchor):
                    yield spans()
                    number, places, size = {}, [], 0
        if places:
            yield spans()

    # The joins are written alike, so that Spark shuffles the texts once for all of them.
    is_copy = F.coalesce(F.array_contains("copies", F.md5(F.col("text").cast("binary"))), F.lit(False))
    own_text = F.when(~is_copy, F.col("text")).alias("text")
    shared = shared_keys(texts.join(copies, "doc_id", "left").select("doc_id", own_text), extract, earlier_only=False)
    around = (texts.join(shared, "doc_id", "left").join(copies, "doc_id", "left").select("doc_id", own_text, "keys")
              .mapInArrow(
        surround, "target int, anchor long, doc_id long, start long, context binary"))
    repeated = (around.repartitionById(n, F.col("target")).sortWithinPartitions("anchor")
                .select("anchor", "doc_id", "start", "context").mapInArrow(compare, "doc_id long, spans binary")
                .groupBy("doc_id").agg(F.collect_list("spans").alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = utf8(part.column("text"))
                rows = []
                for a, b, spans, copy in zip(offsets[:-1], offsets[1:], part.column("spans").to_pylist(),
                                             part.column("copy").to_pylist()):
                    gone = np.full(b - a + 1, copy, np.int32)
                    gone[-1] = 0
                    if spans and not copy:
                        edges = np.minimum(np.frombuffer(b"".join(spans), np.int64), b - a)
                        np.add.at(gone, edges[::2], 1)
                        np.subtract.at(gone, edges[1::2], 1)
                        gone = np.cumsum(gone)
                    taken = gone[:-1] > 0
                    runs = int(np.count_nonzero(np.diff(taken.astype(np.int8), prepend=0) == 1))
                    rows.append((b - a, int(taken.sum()), runs, data[a:b][~taken].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, t) for c, t in zip(
                        zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(repeated, "doc_id", "left").join(copies, "doc_id", "left")
            .select("doc_id", "text", "spans", is_copy.alias("copy"))
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
