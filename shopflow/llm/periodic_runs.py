"""Find every stretch of words that repeats itself, by Lyndon roots.

The first phase of a suffix sorter groups suffixes by the longest Lyndon word
that each begins with.  Run once in the order of the words and once in the
opposite order, it gives the root of every run; how far a root's period
reaches to both sides completes the run.

G. Bannai and others, "The Runs Theorem" (2017); U. Baier, "Linear-time Suffix
Sorting" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.arrow_text import mix, runs, sequence_hashes, slices, span_hashes, utf8
from shopflow.session import ship_package


def lyndon_lengths(text: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place of a sequence of small integers.

    Groups are taken from the highest down.  Each of a group's members is
    appended to the lower word that ends where it starts; words that grew by
    equally many members leave their group together, for one just above it.
    """
    n = len(text)
    order = np.argsort(text, kind="stable")
    cuts = np.flatnonzero(np.diff(text[order])) + 1
    members = [part.tolist() for part in np.split(order, cuts)] if n else []
    group = np.unique(text, return_inverse=True)[1].tolist()
    left = [len(part) for part in members]
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    end = list(range(1, n + 1))
    # The longest word so far that ends before each place.
    before = list(range(-1, n))
    done = bytearray(n + 1)
    done[n] = 1  # reached from the first place, which nothing stands before
    at = len(members) - 1
    while at >= 0:
        grown: dict[int, int] = {}
        for i in members[at]:
            if group[i] != at:
                continue
            done[i] = 1
            longer = before[i]
            if not done[longer]:
                grown[longer] = grown.get(longer, 0) + 1
                end[longer] = end[i]
                before[end[i]] = longer
        leaving: dict[tuple[int, int], list[int]] = {}
        for i, copies in grown.items():
            leaving.setdefault((copies, group[i]), []).append(i)
        # More copies stand higher, so they are put above the old group first.
        for copies, old in sorted(leaving, reverse=True) if len(leaving) > 1 else leaving:
            moved = leaving[copies, old]
            if len(moved) == left[old]:
                continue
            new, higher = len(members), above[old]
            members.append(moved)
            left[old] -= len(moved)
            left.append(len(moved))
            below.append(old)
            above.append(higher)
            above[old] = new
            below[higher] = new
            for i in moved:
                group[i] = new
        at = below[at]
    return np.array(end, np.int64) - np.arange(n)


class CommonExtensions:
    """How far a sequence of hashes agrees with itself from two places on, by hashes of spans of 2**k values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(mix(last[:-half] * np.uint64(0x9E3779B97F4A7C15) + last[half:]))

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal values from ``a`` and ``b`` on, where a < b."""
        reach = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            inside = np.flatnonzero(b + reach < len(level))
            same = level[(a + reach)[inside]] == level[(b + reach)[inside]]
            reach[inside[same]] += 1 << k
        return reach

    def back(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal values that end before ``a`` and ``b``, where a < b."""
        reach = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            level, step = self.levels[k], 1 << k
            inside = np.flatnonzero(a - reach >= step)
            same = level[(a - reach)[inside] - step] == level[(b - reach)[inside] - step]
            reach[inside[same]] += step
        return reach


def repeating_stretches(words: np.ndarray, first: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of texts in which any run lies: places whose neighbourhood comes again in the same text.

    A run of at least ``shortest`` words agrees with itself, one period on, over
    half its length or more, so spans of half that length cover it twice.
    """
    span = -(-shortest // 2)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.flatnonzero(np.arange(len(words)) + span <= first[1:][text])
    keys = mix(sequence_hashes(words, starts, starts + span) + text[starts].astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(starts), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts[again], 1)
    np.subtract.at(edges, starts[again] + span, 1)
    begin, end, _ = runs(np.cumsum(edges[:-1]) > 0, first)
    return begin, end


def find_word_runs(words: np.ndarray, first: np.ndarray,
                   shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in texts given as word hashes, by start, then period."""
    begin, end = repeating_stretches(words, first, shortest)
    none = np.zeros(0, np.int64)
    if not len(begin):
        return none, none, none
    # The stretches in a row, each with a mark behind it that is like nothing else and lower than all words.
    sizes = end - begin + 1
    place = np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
    marks = np.cumsum(sizes) - 1
    place[marks] = -1
    values = words[place]
    symbols = np.unique(values, return_inverse=True)[1] + 1
    values[marks] = mix(np.arange(len(marks), dtype=np.uint64) + np.uint64(1 << 63))
    same = CommonExtensions(values)
    found = []
    for order in (symbols, symbols.max() + 1 - symbols):
        order[marks] = 0
        period = lyndon_lengths(order)
        root = np.flatnonzero(np.arange(len(values)) + period < len(values))
        root = root[values[root] == values[root + period[root]]]
        period = period[root]
        back = same.back(root, root + period)
        length = back + same.ahead(root, root + period) + period
        kept = length >= np.maximum(2 * period, shortest)
        found.append(np.stack([place[(root - back)[kept]], period[kept], length[kept]], axis=1))
    start, period, length = np.unique(np.concatenate(found), axis=0).T
    return start, length, period


def collapse_runs(documents: DataFrame, shortest: int = 12) -> DataFrame:
    """All runs of words in every text, and the text with one period left of each.

    A run is a stretch of ``shortest`` words or more whose words come again
    after a period (the smallest that holds), at least twice in all, and that no
    neighbouring word extends.  Words are what white space parts; only equal
    bytes are equal words.  Returns doc_id, n_words, runs (array of start,
    length and period in words, by start, then period) and text (words joined by
    one space, without those behind the first period of a run), one row per row
    of ``documents``.  A text that is NULL or has no word has no run and
    becomes empty.
    """
    ship_package(documents.sparkSession)
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=1 << 20):
                data, offsets = utf8(part.column("text"))
                begin, end, first = runs(~((data == 32) | ((data >= 9) & (data <= 13))), offsets)
                start, length, period = find_word_runs(span_hashes(data, begin, end), first, shortest)
                edges = np.zeros(len(begin) + 1, np.int64)
                np.add.at(edges, start + period, 1)
                np.subtract.at(edges, start + length, 1)
                kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
                left = np.searchsorted(kept, first)
                # Each kept word with the byte behind it, which becomes a space or goes at the end of a text.
                sizes = end[kept] - begin[kept] + 1
                ends = np.cumsum(sizes)
                joined = np.append(data, np.uint8(32))[np.arange(sizes.sum()) + np.repeat(begin[kept] - ends + sizes, sizes)]
                joined[ends - 1] = 32
                last = left[1:][np.diff(left) > 0] - 1
                joined = np.delete(joined, ends[last] - 1)
                bounds = np.append(0, ends)[left] - np.append(0, np.cumsum(np.diff(left) > 0))
                text = np.searchsorted(first, start, "right") - 1
                found = pa.StructArray.from_arrays(
                    [pa.array(start - first[text]), pa.array(length), pa.array(period)], fields=list(run_type))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(first)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first), pa.int32()), found),
                    pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(bounds.astype(np.int64)),
                                                     pa.py_buffer(joined)).cast(pa.string()),
                ], names=["doc_id", "n_words", "runs", "text"])

    schema = T.StructType([documents.schema["doc_id"], *T.StructType.fromDDL(
        "n_words long, runs array<struct<start:long,length:long,period:long>>, text string")])
    return documents.select("doc_id", "text").mapInArrow(collapse, schema)


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """Number of runs, the longest one and digests, one row per row of ``collapse_runs``.

    Of equally long runs the first counts, then that of the smaller period.
    ``runs_sha256`` is over one line ``start,length,period`` per run.
    """
    runs_of = F.col("runs")
    longest = F.array_max(F.transform(runs_of, lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))

    def line(run: Column) -> Column:
        return F.concat(run["start"], F.lit(","), run["length"], F.lit(","), run["period"], F.lit("\n"))

    return collapsed.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(runs_of, line), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
