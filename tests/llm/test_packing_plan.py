"""Packing plans place every piece once, and nearly fill their sequences."""

import numpy as np
import pytest

from shopflow.llm.packing import plan, sequences_of

RANDOM = np.random.default_rng(3)


def best_fit_decreasing(lengths, capacity):
    """Number of sequences if each piece, longest first, goes where it leaves the least room."""
    room = []
    for n in sorted(lengths, reverse=True):
        fits = [(r, i) for i, r in enumerate(room) if r >= n]
        if fits:
            room[min(fits)[1]] -= n
        else:
            room.append(capacity - n)
    return len(room)


@pytest.mark.parametrize("lengths", [
    RANDOM.integers(1, 4097, 1500), RANDOM.integers(900, 2600, 1500),
    np.clip(RANDOM.lognormal(5.5, 1.2, 3000).astype(int), 1, 4096), np.full(100, 1366), np.array([4096, 1])])
def test_plans_are_whole_and_as_short_as_best_fit(lengths):
    counts = np.bincount(lengths, minlength=4097)
    ranges = plan(counts, 4096)
    taken, pieces = {}, np.zeros(4097, int)
    for r in ranges:
        for k in range(r.count):
            taken.setdefault(r.sequence + k // r.each, []).append((r.offset + k % r.each * r.length, r.length))
        assert r.first == pieces[r.length]
        pieces[r.length] += r.count
    assert (pieces == counts).all()
    assert sorted(taken) == list(range(sequences_of(ranges)))
    for places in taken.values():
        places.sort()
        assert [at for at, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
        assert sum(n for _, n in places) <= 4096
    assert len(taken) <= 1.01 * best_fit_decreasing(lengths.tolist(), 4096)


def test_no_pieces_need_no_sequence():
    assert plan(np.zeros(4097), 4096) == []
