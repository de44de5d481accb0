"""Exact n-gram Jaccard self-join of documents, and the groups that its links form.

Documents are sets of word shingles.  Two documents link when the Jaccard
similarity of their sets reaches the threshold.  The work goes from cheap and
wide to exact and narrow:

1. every text is hashed to its shingle set; equal sets become one class;
2. min-wise hash bands name the classes that may be similar at all.  Bands
   are short and many: at the threshold itself a link is missed with a
   probability below 1e-9, above it far less;
3. the candidates that hang together are laid out in tiles by set size: a
   tile holds one size band and the next, as sets further apart cannot reach
   the threshold.  A tile over its size limit is split, and each pair of
   parts meets in a tile of its own;
4. within a tile, hashed bitmaps bound the overlap of two sets from above;
   what passes is settled by intersecting the sorted hash arrays.

Only pairs of document ids leave a tile, at most one per document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.arrow_text import lower_ascii, mix, runs, slices, span_hashes, utf8
from shopflow.llm.components import connected_components
from shopflow.session import cut_lineage, ship_package

BAND_ROWS = 4
#: Shingle hashes (8 bytes each) that one part of a tile holds at most, but for a single longer set.
TILE_HASHES = 2_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words has one shingle."""
    data = lower_ascii(data)
    starts, ends, first = runs(~((data == 32) | ((data >= 9) & (data <= 13))), offsets)
    word = span_hashes(data, starts, ends)
    shingle = word[:max(0, len(word) - words + 1)]
    for k in range(1, words):
        shingle = mix(shingle * np.uint64(3) + word[k:k + len(shingle)])
    sets = []
    for lo, hi in zip(first[:-1], first[1:]):
        if hi - lo >= words:
            sets.append(np.unique(shingle[lo:hi - words + 1]))
        elif hi > lo:
            whole = np.uint64(hi - lo)
            with np.errstate(over="ignore"):
                for w in word[lo:hi]:
                    whole = mix(np.array([whole * np.uint64(5) + w]))[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def band_count(threshold: float) -> int:
    """Bands after which a pair at the threshold is missed once in 1e9 or less."""
    return math.ceil(math.log(1e-9) / math.log(1 - threshold ** BAND_ROWS))


def _bands(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One 64-bit key per band: the hash of its minima."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(least, (low[None, at:at + 4096] * factors[:, None]).min(axis=1), out=least)
    grouped = least.reshape(-1, BAND_ROWS).astype(np.uint64)
    key = np.arange(1, len(grouped) + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        key = mix(key * np.uint64(3) + grouped[:, k])
    return key


def signatures(documents: DataFrame, words: int, threshold: float) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and bands of every document."""
    n_bands = band_count(threshold)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, n_bands * BAND_ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(*utf8(part.column("text")), words)
                bands = [_bands(s, factors) if len(s) else np.zeros(0, np.uint64) for s in sets]
                ends = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands).view(np.int64))),
                ], names=["doc_id", "n_shingles", "set_key", "bands"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _candidate_links(classes: DataFrame) -> DataFrame:
    """Links (a, b) that join all classes with a band in common.

    Each task first links the classes that it holds itself and passes one
    class per band on, so a band that very many classes share stays small.
    """
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = batch.column("bands")
            key = bands.flatten().to_numpy(zero_copy_only=False)
            node = np.repeat(batch.column("node").to_numpy(zero_copy_only=False),
                             np.diff(bands.offsets.to_numpy()))
            order = np.lexsort((node, key))
            key, node = key[order], node[order]
            first = np.ones(len(key), bool)
            first[1:] = key[1:] != key[:-1]
            least = node[np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))]
            linked = np.unique(np.stack([node[~first], least[~first]], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([key[first], np.zeros(len(linked), np.int64)])),
                pa.array(np.concatenate([node[first], linked[:, 0]])),
                pa.array(np.concatenate([np.zeros(first.sum(), np.int64), linked[:, 1]]),
                         mask=np.arange(first.sum() + len(linked)) < first.sum()),
            ], names=["band", "a", "b"])

    found = cut_lineage(classes.select("node", "bands").mapInArrow(local, "band long, a long, b long"))
    shared = found.where("b is null").groupBy("band").agg(F.min("a").alias("b"), F.max("a").alias("top"))
    across = (found.where("b is null").select("band", "a")
              .join(shared.where("top > b").select("band", "b"), "band").where("a <> b"))
    return found.where("b is not null").select("a", "b").unionByName(across.select("a", "b")).distinct()


def _link_tile(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs (node, smallest node of its group) for the groups that the links between the sets of one tile form."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    nodes, sizes, sets = nodes[order], sizes[order], [sets[i] for i in order]
    width = 1 << max(6, (2 * int(sizes[-1]) - 1).bit_length())
    bitmap = np.zeros((len(sets), width // 8), np.uint8)
    for i, s in enumerate(sets):
        bits = np.zeros(width, np.uint8)
        bits[s & np.uint64(width - 1)] = 1
        bitmap[i] = np.packbits(bits)
    bitmap = bitmap.view(np.uint64)
    root = np.arange(len(sets))
    for i in range(1, len(sets)):
        # Sets of under this share of the size of set i cannot reach the threshold with it.
        low = np.searchsorted(sizes, -(-percent * sizes[i] // 100))
        # The closest sizes come first, few at a time: in a large group the first links settle all the others.
        others, step = np.arange(i - 1, low - 1, -1), 16
        while len(others := others[root[others] != root[i]]):
            group, others = others[:step], others[step:]
            step = min(4 * step, 1024)
            least = -(-percent * (sizes[group] + sizes[i]) // (100 + percent))
            extra = np.bitwise_count(bitmap[group] & ~bitmap[i]).sum(axis=1)
            possible = sizes[group] - extra >= least
            for j, n in zip(group[possible], least[possible]):
                if root[j] == root[i]:
                    continue
                where = np.searchsorted(sets[i], sets[j])
                where[where == sizes[i]] = 0
                if np.count_nonzero(sets[i][where] == sets[j]) >= n:
                    root[root == root[j]] = root[i]
    # Stars instead of the links themselves, which may form long chains.
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, root, nodes)
    return [(int(a), int(b)) for a, b in zip(nodes, least[root]) if a != b]


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents that links of at least ``percent`` % Jaccard similarity connect.

    Words are maximal runs of anything but ASCII white space, A-Z in lower
    case; a document is the set of its distinct runs of ``words`` words.
    Returns doc_id, n_shingles and component_id, the smallest doc_id of the
    group (a document without links is its own group), one row per row of
    ``documents``; other columns are ignored.

    A text without words, NULL included, links with nothing.  Rows that repeat
    a doc_id are one document: their texts belong together.  Rows without a
    doc_id take no part and get a NULL component_id.
    """
    ship_package(documents.sparkSession)
    signed = cut_lineage(signatures(documents, words, percent / 100))
    usable = signed.where("doc_id is not null and n_shingles > 0")
    members = usable.groupBy("set_key").agg(F.min("doc_id").alias("node"))
    same = usable.select("set_key", "doc_id").distinct().join(members, "set_key")
    # One document stands for all with its set; an id that stands for several sets joins them by itself.
    classes = usable.join(members, (usable.set_key == members.set_key) & (usable.doc_id == members.node), "left_semi") \
        .select(F.col("doc_id").alias("node"), "n_shingles", "bands")
    groups = cut_lineage(connected_components(_candidate_links(classes)))

    step = math.log(100 / percent)
    sized = classes.join(groups, "node").select(
        "node", "component", "n_shingles", F.floor(F.log("n_shingles") / step + 1e-9).cast("int").alias("band"))
    laid = sized.select("node", "component", "n_shingles", F.explode(F.array("band", F.col("band") - 1)).alias("band"))
    parts = (laid.groupBy("component", "band")
             .agg(F.ceil(F.sum("n_shingles") / F.lit(TILE_HASHES)).cast("int").alias("parts"),
                  F.count("*").alias("sets")).where("sets > 1"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    tiles = (laid.join(parts, ["component", "band"]).withColumn("part", part)
             .select("node", "component", "band",
                     F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"), "part")
             .select("node", "component", "band", F.least("part", "other").alias("i"),
                     F.greatest("part", "other").alias("j")))
    tiles = cut_lineage(tiles.distinct())

    def link(tile: pa.Table) -> pa.Table:
        nodes, sets = [], []
        for batch in tile.combine_chunks().to_batches():
            for piece in slices(batch):
                nodes += piece.column("node").to_pylist()
                sets += shingle_sets(*utf8(piece.column("text")), words)
        filled = [k for k, s in enumerate(sets) if len(s)]
        found = _link_tile(np.array(nodes)[filled], [sets[k] for k in filled], percent) if filled else []
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    # Texts compress better than their hashes, so each tile hashes its own.
    texts = (documents.select(F.col("doc_id").cast("long").alias("node"), "text")
             .join(tiles.select("node").distinct(), "node", "left_semi").distinct())
    links = (texts.join(tiles, "node").select("component", "band", "i", "j", "node", "text")
             .groupBy("component", "band", "i", "j").applyInArrow(link, "a long, b long"))
    # Documents with equal sets hang on the one that stands for them; only ids of several sets need the links.
    several = same.groupBy("doc_id").agg(F.min("node").alias("b"), F.max("node").alias("a")).where("a > b")
    joined = same.join(several.select("doc_id"), "doc_id", "left_semi") \
        .select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    final = connected_components(links.unionByName(joined))
    nodes = members.join(final, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "set_key").join(nodes, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce(
                        F.when(F.col("n_shingles") > 0, F.col("component_id")), F.col("doc_id")))
                    .alias("component_id")))
