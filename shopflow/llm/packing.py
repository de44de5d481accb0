"""Pack tokenized documents into sequences of a fixed number of tokens.

Which pieces share a sequence depends on their lengths alone, and there are
only as many lengths as a sequence has tokens.  So the plan is made from the
number of pieces of each length, in steps and memory that do not grow with the
corpus, and says for ranges of pieces of one length where they go.

The plan follows the linear grouping scheme of de la Vega and Lueker,
"Bin packing can be solved within 1 + epsilon in linear time" (1981): large
lengths are sorted and cut into groups of equal cardinality, a length counts as
the largest of its group, and full configurations of these few sizes are chosen.
Then the pieces themselves take the places, and small pieces go by best fit,
longest first, into what is left.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.tokens import token_ids
from shopflow.session import cut_lineage

#: Pieces of more than this share of a sequence are large.
LARGE = 1 / 8
#: Numbers of groups that are tried; more groups round less, fewer leave more pieces of one size.
GROUPS = (48, 192, 768)


class Range(NamedTuple):
    """Pieces ``first`` and on of one length: ``each`` in a row in every sequence from ``sequence`` on."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int
    each: int


def _groups(counts: np.ndarray, small: int, number: int) -> list[tuple[int, int]]:
    """(rounded length, pieces) of groups of equal cardinality, the longest first."""
    lengths = np.flatnonzero(counts[small + 1:])[::-1] + small + 1
    ends = np.cumsum(counts[lengths])
    if not len(ends):
        return []
    cuts = np.unique(np.linspace(0, ends[-1], number + 1).astype(np.int64))
    return [(int(lengths[np.searchsorted(ends, a, "right")]), int(b - a)) for a, b in zip(cuts[:-1], cuts[1:])]


def _fullest(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """How many of each size fill a sequence best, the longest that is left among them.

    Sums that can be reached are the bits of a number; of several ways to one
    sum the one with the longest sizes is taken.
    """
    lead = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[lead]
    reached, within = 1, (1 << room + 1) - 1
    steps = []  # size, and the sums reached before it was added
    for i in range(lead, len(sizes)):
        for _ in range(min(left[i] - (i == lead), room // sizes[i])):
            more = reached | reached << sizes[i] & within
            if more == reached:
                break
            steps.append((i, reached))
            reached = more
        if reached >> room:
            break
    pattern, tokens = defaultdict(int), reached.bit_length() - 1
    pattern[lead] += 1
    for i, before in reversed(steps):
        if not before >> tokens & 1:
            pattern[i] += 1
            tokens -= sizes[i]
    return pattern


def plan(counts: np.ndarray, capacity: int) -> list[Range]:
    """Where the pieces of each length go; ``counts[n]`` is the number of pieces of n tokens.

    Of the plans with different numbers of groups, the one with the fewest sequences."""
    return min((_plan(counts, capacity, number) for number in GROUPS), key=sequences_of)


def sequences_of(ranges: list[Range]) -> int:
    """How many sequences a plan fills."""
    return max((r.sequence + -(-r.count // r.each) for r in ranges), default=0)


def _plan(counts: np.ndarray, capacity: int, number: int) -> list[Range]:
    counts = np.asarray(counts, np.int64)
    ranges: list[Range] = []
    placed = np.zeros(capacity + 1, np.int64)
    sequences = int(counts[capacity])
    if sequences:
        ranges.append(Range(capacity, 0, sequences, 0, 0, 1))
    counts = counts.copy()
    counts[capacity] = 0
    small = int(capacity * LARGE)
    groups = _groups(counts, small, number)
    sizes, left = [s for s, _ in groups], [n for _, n in groups]
    # The pieces of a group by length, longest first: (length, pieces left).
    lengths = [[n, int(counts[n])] for n in range(capacity - 1, small, -1) if counts[n]][::-1]
    members: list[list[list[int]]] = []
    for _, n in groups:
        members.append([])
        while n:
            take = min(n, lengths[-1][1])
            members[-1].append([lengths[-1][0], take])
            lengths[-1][1] -= take
            n -= take
            if not lengths[-1][1]:
                lengths.pop()
        members[-1].reverse()
    open_ = []  # (tokens left, first sequence, sequences) of runs of sequences filled alike
    while any(left):
        pattern = _fullest(sizes, left, capacity)
        times = min(left[i] // n for i, n in pattern.items())
        for i, n in pattern.items():
            left[i] -= n * times
        while times:
            # The longest run of sequences in which every place takes pieces of one length.
            taken: dict[tuple[int, int], int] = defaultdict(int)
            for i, n in pattern.items():
                at = len(members[i]) - 1
                for _ in range(n):
                    while at and members[i][at][1] <= taken[i, at]:
                        at -= 1
                    taken[i, at] += 1
            same = min([times] + [members[i][at][1] // n for (i, at), n in taken.items() if n])
            offset = 0
            for (i, at), n in taken.items():
                if n:
                    length = members[i][at][0]
                    ranges.append(Range(length, int(placed[length]), n * same, sequences, offset, n))
                    placed[length] += n * same
                    members[i][at][1] -= n * same
                    offset += n * length
            for m in members:
                while m and not m[-1][1]:
                    m.pop()
            open_.append((capacity - offset, sequences, same))
            sequences += same
            times -= same

    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for tokens, first, n in open_:
        room[tokens].append((first, n))
    for length in range(min(small, capacity - 1), 0, -1):
        n = int(counts[length])
        fitting = [t for t in room if t >= length]
        heapq.heapify(fitting)
        while n:
            if not fitting:
                more = -(-n // (capacity // length))
                room[capacity].append((sequences, more))
                sequences += more
                heapq.heappush(fitting, capacity)
            tokens = fitting[0]
            first, run = room[tokens].pop()
            if not room[tokens]:
                del room[tokens]
                heapq.heappop(fitting)
            each = min(tokens // length, n)
            use = min(run, n // each)
            ranges.append(Range(length, int(placed[length]), each * use, first, capacity - tokens, each))
            placed[length] += each * use
            n -= each * use
            if run > use:
                if tokens not in room:
                    heapq.heappush(fitting, tokens)
                room[tokens].append((first + use, run - use))
            rest = tokens - each * length
            if rest:
                if rest >= length and rest not in room:
                    heapq.heappush(fitting, rest)
                room[rest].append((first, use))
    return ranges


def cut(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, each text followed by ``end_id``.

    Adds ``part`` and ``place``: the pieces of one length in a part are numbered from 0.
    """
    lookup = token_ids(documents.sparkSession, tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = lookup().ids
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = ids_of(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at:at + 4 * capacity]
                    n = len(piece) // 4
                    rows.append((doc_id, k, at // 4, n, zlib.crc32(piece), part, int(seen[n])))
                    seen[n] += 1
            types = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(),
                     pa.int64()]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    ids = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {ids}, piece int, start long, length long, ids_crc32 long, part int, place long")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a BPE file of the ``tokenizers`` library that
    drops white space; every text ends with ``end_id``.  Only documents longer
    than a sequence are cut, into full pieces and a last one.

    Returns one row per piece: doc_id, piece (from 0), start (tokens of the
    document before it), length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit values), sequence_id and offset, which fill each sequence
    from 0 without gaps.  A NULL or empty text is its end token alone; rows
    that repeat a doc_id, or have none, are packed each for itself.
    """
    spark = documents.sparkSession
    pieces = cut_lineage(cut(documents, tokenizer, capacity, end_id))
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    by_part = cut_lineage(by_part.select("length", "part", "n", F.coalesce(before, F.lit(0)).alias("before")))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    ranges = np.array(sorted(plan(counts, capacity)), np.int64).reshape(-1, 6)
    shared = spark.sparkContext.broadcast(ranges)

    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        table = shared.value
        length, number = lengths.to_numpy(), numbers.to_numpy()
        at = np.zeros(len(length), np.int64)
        for n in np.unique(length):
            lo, hi = np.searchsorted(table[:, 0], [n, n + 1])
            own = length == n
            at[own] = lo + np.searchsorted(table[lo:hi, 1], number[own], "right") - 1
        _, first, _, sequence, offset, each = table[at].T
        return pd.DataFrame({"sequence_id": sequence + (number - first) // each,
                             "offset": offset + (number - first) % each * length})

    placed = F.pandas_udf(place, "sequence_id long, offset long")
    return (pieces.join(by_part.select("length", "part", "before"), ["length", "part"])
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    placed("length", F.col("place") + F.col("before")).alias("at"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"))
