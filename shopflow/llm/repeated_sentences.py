"""Remove sentences that repeat a run of sentences of an earlier document.

Sentences are parts, or are cut into parts where many words stand between their
ends, and every run of consecutive parts is hashed: from each part forwards, and
to each part backwards, the shortest run with enough parts and words.  A run that
an earlier document has too is a repeat, and every sentence that repeats cover as
a whole goes.  One that they cover in part stays complete, unless they cover no
whole one beside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.arrow_text import lower_ascii, mix, runs, sequence_hashes, slices, span_hashes, utf8
from shopflow.llm.shared_keys import SLICE, shared_keys
from shopflow.session import ship_package

#: Of so many words in a row without the end of a sentence, a part ends after one.  With runs of 2 parts
#: and 20 words, two documents that share any 50 words in a row then share a run too.
WINDOW = 8
#: With more words than this a sentence is no unit: it is text without sentences, of which any part may go.
LONG = 50


def window_minima(values: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Whether each value is the smallest, and the last of equals, of some ``size`` in a row of one text.

    ``first`` has the place of each text's first value.  The choice depends on
    nearby values alone, so equal stretches have equal choices wherever they stand.
    """
    place = np.arange(len(values)) - np.repeat(first[:-1], np.diff(first))
    rest = np.repeat(np.diff(first), np.diff(first)) - place
    before, after = place > 0, rest > 1
    reach = np.ones(len(values), np.int8)
    for k in range(1, size):
        before[k:] &= (place[k:] >= k) & (values[:-k] >= values[k:])
        before[:k] = False
        after[:-k] &= (rest[:-k] > k) & (values[k:] > values[:-k])
        after[-k:] = False
        reach += before
        reach += after
    return reach >= size


class Sentences:
    """Parts of the sentences in a batch of texts, and runs of parts, as index arrays.

    A sentence ends with a word that ends in ``.``, ``!`` or ``?``, at a line
    break, and at the end of the text; white space after it belongs to it.
    Between ends that are far apart, words with the smallest hash nearby end a
    part too, so passages are cut alike whatever text stands around them.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, min_parts: int, min_words: int):
        low = lower_ascii(data)
        starts, ends, first = runs(~((low == 32) | ((low >= 9) & (low <= 13))), offsets)
        words = span_hashes(low, starts, ends)
        breaks = np.zeros(len(data) + 1, np.int64)
        np.cumsum(data == 10, out=breaks[1:])
        last = np.zeros(len(words), bool)
        if len(words):
            last |= np.isin(data[ends - 1], np.frombuffer(b".!?", np.uint8))
            last[:-1] |= breaks[starts[1:]] > breaks[ends[:-1]]
        closed = last.copy()
        last |= window_minima(np.where(last, np.uint64(0), mix(words) | np.uint64(1)), first, WINDOW)
        last[first[1:][np.diff(first) > 0] - 1] = True
        #: Word after each part, word that it begins with, and the text that it is from.
        self.stop = np.flatnonzero(last) + 1
        self.start = np.concatenate([[0], self.stop[:-1]]).astype(np.int64)[:len(self.stop)]
        self.text = np.searchsorted(first, self.start, "right") - 1
        self.first = np.searchsorted(self.text, np.arange(len(offsets)))
        #: First part of each sentence, and sentences before each text.
        sentence = np.zeros(len(self.stop), bool)
        sentence[self.first[:-1][np.diff(self.first) > 0]] = True
        sentence[1:] |= closed[self.stop[:-1] - 1]
        number = np.cumsum(sentence) - 1
        sentence |= (np.bincount(number, self.stop - self.start) > LONG)[number] if len(number) else False
        self.opens = np.flatnonzero(sentence)
        self.sentences = np.searchsorted(self.opens, self.first)
        #: Bytes of each part, with the white space up to the next; the first has what stands before it.
        self.begin = starts[self.start]
        opens = self.first[:-1][np.diff(self.first) > 0]
        self.begin[opens] = offsets[self.text[opens]]
        self.end = np.append(self.begin[1:], len(data))[:len(self.begin)]
        closes = self.first[1:][np.diff(self.first) > 0] - 1
        self.end[closes] = offsets[self.text[closes] + 1]

        n = np.arange(len(self.stop))
        head = np.maximum(n + min_parts - 1, np.searchsorted(self.stop, self.start + min_words))
        tail = np.minimum(n - min_parts + 1, np.searchsorted(self.start, self.stop - min_words, "right") - 1)
        forth, back = head < self.first[self.text + 1], tail >= self.first[self.text]
        a = np.concatenate([n[forth], tail[back]])
        b = np.concatenate([head[forth], n[back]])
        pair = np.unique(a * (len(n) + 1) + b) if len(a) else a
        #: First and last part of each run, and its hash.
        self.run_from, self.run_to = pair // (len(n) + 1), pair % (len(n) + 1)
        self.run_hash = sequence_hashes(words, self.start[self.run_from], self.stop[self.run_to])

    def in_whole_sentences(self, covered: np.ndarray) -> np.ndarray:
        """Parts to remove of those that repeats cover: whole sentences, or all parts of a stretch without any."""
        if not covered.any():
            return covered
        whole = np.repeat(np.logical_and.reduceat(covered, self.opens), np.diff(np.append(self.opens, len(covered))))
        new = covered.copy()
        new[1:] &= ~covered[:-1] | (self.text[1:] != self.text[:-1])
        stretch = np.cumsum(new)
        return whole | covered & (np.bincount(stretch, whole & covered) == 0)[stretch]


def remove_repeated_sentences(documents: DataFrame, min_parts: int = 2, min_words: int = 20) -> DataFrame:
    """Take sentences out of ``text`` that repeat a run of an earlier document.

    Runs have at least ``min_parts`` sentences, or parts of long ones, and
    ``min_words`` words.  Whole sentences go; parts of them go only where there
    are more than ``LONG`` words to a sentence, or where a shared passage holds no
    whole one.  A-Z count as lower case and white space between words does not count.  The
    document with the smallest doc_id keeps a run.  Within one document a run
    is also removed where it comes again without overlapping its first place.

    Returns the rows and columns of ``documents`` with the remaining text, and
    adds n_sentences and n_removed (sentences that lost text; replacing columns of those names).  A NULL
    text stays NULL and has no sentences; a text of which nothing is left is
    empty.  Rows without a doc_id keep their text, as their order is unknown.
    Rows that repeat a doc_id do not count against each other.
    """
    ship_package(documents.sparkSession)

    def extract(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = Sentences(data, offsets, min_parts, min_words)
        return found.run_hash, found.text[found.run_from]

    repeated = shared_keys(documents.select(F.col("doc_id").cast("long"), "text"), extract, earlier_only=True)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SLICE):
                data, offsets = utf8(part.column("text"))
                found = Sentences(data, offsets, min_parts, min_words)
                gone = np.zeros(len(found.stop) + 1, np.int64)
                known = part.column("keys").to_pylist()
                ids = part.column("doc_id")
                run_text = np.searchsorted(found.text[found.run_from], np.arange(len(offsets)))
                for i, keys in enumerate(known):
                    lo, hi = run_text[i], run_text[i + 1]
                    if hi == lo or not ids[i].is_valid:
                        continue
                    hashes, a, b = found.run_hash[lo:hi], found.run_from[lo:hi], found.run_to[lo:hi]
                    _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
                    again = a > b[first][same]
                    if keys:
                        again |= np.isin(hashes, np.frombuffer(keys, np.uint64))
                    np.add.at(gone, a[again], 1)
                    np.add.at(gone, b[again] + 1, -1)
                gone = found.in_whole_sentences(np.cumsum(gone)[:-1] > 0)
                edges = np.zeros(len(data) + 1, np.int8)
                edges[found.begin[gone]] += 1
                np.subtract.at(edges, found.end[gone], 1)
                kept = np.cumsum(edges[:-1], dtype=np.int8) == 0
                left = np.concatenate([[0], np.cumsum(kept)])[offsets]
                text = pa.LargeStringArray.from_buffers(
                    len(part), pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[kept]))
                missing = part.column("text").is_null()
                touched = np.logical_or.reduceat(gone, found.opens) if len(gone) else gone
                counts = np.concatenate([[0], np.cumsum(touched)])[found.sentences]
                yield pa.RecordBatch.from_arrays([
                    part.column("row"), pa.compute.if_else(missing, None, text).cast(pa.string()),
                    pa.array(np.diff(found.sentences), pa.int64()), pa.array(np.diff(counts), pa.int64()),
                ], names=["row", "text", "n_sentences", "n_removed"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("row"))
    joined = rows.join(repeated, "doc_id", "left").select("doc_id", "text", "row", "keys")
    schema = (f"row {joined.schema['row'].dataType.simpleString()}, text string, n_sentences long, n_removed long")
    cleaned = joined.mapInArrow(remove, schema)
    made = {"text": F.col("text"), "n_sentences": F.col("n_sentences"), "n_removed": F.col("n_removed")}
    columns = [made.pop(c) if c in made else F.col("row").getField(c).alias(c) for c in documents.columns]
    return cleaned.select(*columns, *made.values())
