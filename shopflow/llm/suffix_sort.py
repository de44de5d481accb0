"""Suffix arrays by induced sorting, and their permuted common prefixes.

Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting" (2009), with each bucket handled as a whole: the suffixes that
stand in a bucket place their predecessors in one step.
"""

from __future__ import annotations

import numpy as np

from shopflow.llm.arrow_text import sequence_hashes

#: Above so many symbols a reduced text has few repeats left, and ranks are doubled instead of buckets walked.
MANY_SYMBOLS = 1024


def _grouped(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stable order by symbol; the distinct symbols, how many each has, and every item's rank in its symbol."""
    # All symbols here are below 2**16, for which numpy has a linear-time sort.
    order = np.argsort(symbols.astype(np.uint16), kind="stable")
    ranked = symbols[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    sizes = np.diff(np.append(first, len(ranked)))
    return order, ranked[first], sizes, np.arange(len(ranked)) - np.repeat(first, sizes)


def _induce(text: np.ndarray, rises: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Place all suffixes from the order of the leftmost-smaller ones (``seeds``)."""
    sizes = np.bincount(text)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    array = np.zeros(len(text), np.int64)
    order, symbols, counts, rank = _grouped(text[seeds])
    seeded = np.zeros(len(sizes), np.int64)
    seeded[symbols] = counts
    array[np.repeat(ends[symbols] - counts, counts) + rank] = seeds[order]
    present = np.flatnonzero(sizes)

    head = starts.copy()

    def falling(block: np.ndarray) -> None:
        before = block[block > 0] - 1
        before = before[~rises[before]]
        if len(before):
            order, symbols, counts, rank = _grouped(text[before])
            array[np.repeat(head[symbols], counts) + rank] = before[order]
            head[symbols] += counts

    for c in present:
        at = starts[c]
        while at < head[c]:
            at, block = head[c], array[at:head[c]].copy()
            falling(block)
        falling(array[ends[c] - seeded[c]:ends[c]].copy())

    tail = ends.copy()

    def rising(block: np.ndarray) -> None:
        before = block[block > 0] - 1
        before = before[rises[before]]
        if len(before):
            order, symbols, counts, rank = _grouped(text[before])
            array[np.repeat(tail[symbols], counts) - 1 - rank] = before[order]
            tail[symbols] -= counts

    for c in present[::-1]:
        at = ends[c]
        while at > tail[c]:
            at, block = tail[c], array[tail[c]:at][::-1].copy()
            rising(block)
        rising(array[starts[c]:head[c]][::-1].copy())
    array[0] = len(text) - 1
    return array


def _double(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by ranks of spans that double in length; only suffixes that are still equal are sorted again."""
    n, step = len(text), 1
    order = np.argsort(text, kind="stable")
    key, slots, rank = text[order], np.arange(n), np.empty(n, np.int64)
    while True:
        # A rank is the first place of all suffixes that are equal so far.
        new = np.concatenate([[True], key[1:] != key[:-1]])
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(key)))
        rank[order[slots]] = np.repeat(slots[first], sizes)
        slots = slots[np.repeat(sizes > 1, sizes)]
        if not len(slots):
            return order
        items = order[slots]
        ahead = np.where(items + step < n, rank[np.minimum(items + step, n - 1)] + 1, 0)
        key = rank[items] * (n + 1) + ahead
        again = np.argsort(key)
        order[slots], key = items[again], key[again]
        step *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order.  The last symbol is 0 and stands nowhere else."""
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    change = np.where(text[:-1] != text[1:], np.arange(n - 1), n)
    change = np.minimum.accumulate(change[::-1])[::-1]
    rises = np.ones(n, bool)
    rises[:-1] = text[change] < text[change + 1]
    smaller = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    array = _induce(text, rises, smaller)
    # Name each substring from one leftmost-smaller place to the next by its rank.
    spans = sequence_hashes(text.astype(np.uint64), smaller, np.append(smaller[1:] + 1, n))
    place = np.full(n, -1)
    place[smaller] = np.arange(len(smaller))
    order = place[array]
    order = order[order >= 0]
    names = np.empty(len(smaller), np.int64)
    names[order] = np.concatenate([[0], np.cumsum(spans[order[1:]] != spans[order[:-1]])])
    if names.max() < len(smaller) - 1:
        order = suffix_array(names) if names.max() < MANY_SYMBOLS else _double(names)
    return _induce(text, rises, smaller[order])


def common_prefixes_reach(text: np.ndarray, array: np.ndarray, length: int) -> np.ndarray:
    """The permuted common prefixes, asked for one length.

    For each position of the text, whether its suffix has ``length`` symbols in
    common with the suffix before it in the array.
    """
    before = np.empty(len(text), np.int64)
    before[array[1:]] = array[:-1]
    before[array[0]] = -1
    whole = np.arange(max(0, len(text) - length + 1))
    spans = sequence_hashes(text.astype(np.uint64), whole, whole + length)
    reach = np.zeros(len(text), bool)
    other = before[:len(whole)]
    there = (other >= 0) & (other < len(whole))
    reach[:len(whole)][there] = spans[there] == spans[other[there]]
    return reach
