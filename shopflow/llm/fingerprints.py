"""Fingerprint texts by prefix polynomial hashes and tell how alike two texts are.

Prefix sums of a polynomial modulo a prime give the hash of any span in
constant time.  So all spans of one length, equality of any two spans, and by
binary search the longest common extension of two places cost one pass over
the characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopflow.llm.arrow_text import mix
from shopflow.session import ship_package

PRIMES = (2**31 - 1, 2**31 - 19)
BASE = 1_000_003
#: Characters of the spans that a fingerprint is made of, and how many of them it keeps.
SPAN, KEPT = 16, 64
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(prime: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    have = _tables.get(prime)
    if have is None or len(have[0]) < n:
        size = 1 << max(12, (n - 1).bit_length())
        made = []
        for base in (BASE, pow(BASE, -1, prime)):
            row = np.ones(1, np.uint64)
            while len(row) < size:
                row = np.concatenate([row, row * np.uint64(pow(base, len(row), prime)) % np.uint64(prime)])
            made.append(row)
        have = _tables[prime] = (made[0], made[1])
    return have[0][:n], have[1][:n]


class PrefixHashes:
    """Hashes of all prefixes of a text; positions count code points."""

    def __init__(self, text: str):
        self.codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.prefixes = []
        for prime in PRIMES:
            prefix = np.zeros(len(self.codes) + 1, np.uint64)
            np.cumsum(self.codes * _powers(prime, len(self.codes))[0] % np.uint64(prime), out=prefix[1:])
            self.prefixes.append(prefix % np.uint64(prime))

    def __len__(self) -> int:
        return len(self.codes)

    def spans(self, starts: np.ndarray, ends: np.ndarray, k: int = 0) -> np.ndarray:
        """Hashes modulo prime ``k`` of the spans from ``starts`` to ``ends``."""
        prime, prefix = np.uint64(PRIMES[k]), self.prefixes[k]
        return (prefix[ends] + prime - prefix[starts]) % prime * _powers(PRIMES[k], len(self) + 1)[1][starts] % prime

    def key(self, start: int, end: int) -> tuple[int, int, int]:
        """Length and both hashes of a span: equal for equal spans, whatever text they are in."""
        at, to = np.array([start]), np.array([end])
        return end - start, int(self.spans(at, to, 0)[0]), int(self.spans(at, to, 1)[0])

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters from two places on are equal."""
        low, high = 0, min(len(self) - start, len(other) - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.key(start, start + middle) == other.key(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def sketch(self) -> np.ndarray:
        """The smallest distinct hashes of all spans of SPAN characters; a shorter text is one span."""
        if not len(self):
            return np.zeros(0, np.uint64)
        starts = np.arange(max(1, len(self) - SPAN + 1))
        hashes = mix(self.spans(starts, np.minimum(starts + SPAN, len(self)))) >> np.uint64(32)
        if len(hashes) > 4 * KEPT:
            least = np.unique(np.partition(hashes, 4 * KEPT)[:4 * KEPT])
            if len(least) >= KEPT:
                return least[:KEPT]
        return np.unique(hashes)[:KEPT]


def fingerprint(hashes: PrefixHashes) -> str:
    """Length and hash of the whole text, then its sketch, in hexadecimal digits."""
    whole = "".join(f"{part:08x}" for part in hashes.key(0, len(hashes)))
    return whole + "".join(f"{h:08x}" for h in hashes.sketch().tolist())


def likeness(one: str, other: str) -> float:
    """Estimated share of spans that two fingerprinted texts have in common, of all that either has."""
    if one == other:
        return 1.0
    first, second = ({f[i:i + 8] for i in range(24, len(f), 8)} for f in (one, other))
    least = sorted(first | second)[:KEPT]
    return len(first & second & set(least)) / len(least) if least else 1.0


def compare_texts(documents: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Fingerprint ``text`` and compare it with other text columns of the same row.

    ``others`` maps column names to short names.  Returns all other columns,
    then n_chars and fingerprint of ``text``, and for every short name NAME:
    NAME_fingerprint, near_NAME (likeness of the fingerprints, 0 to 1) and
    NAME_common_start (equal characters from the start).  These replace columns
    of the same names.  NULL counts as empty; equal texts have equal
    fingerprints, and an empty text is like nothing but an empty one.
    """
    ship_package(documents.sparkSession)
    made = ["n_chars long", "fingerprint string"]
    for name in others.values():
        made += [f"{name}_fingerprint string", f"near_{name} double", f"{name}_common_start long"]
    names = [m.split()[0] for m in made]
    kept = [c for c in documents.columns if c != text and c not in others and c not in names]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: dict[str, tuple[PrefixHashes, str]] = {}
        for batch in batches:
            rows = []
            for values in zip(*(batch.column(c) for c in (text, *others))):
                values = [v.as_py() or "" for v in values]
                # A text often comes again in the next row, as when documents meet their neighbours.
                now = {v: recent[v] for v in values if v in recent}
                for v in values:
                    if v not in now:
                        hashes = PrefixHashes(v)
                        now[v] = hashes, fingerprint(hashes)
                recent = now
                first, own = now[values[0]]
                row = [len(first), own]
                for other, theirs in (now[v] for v in values[1:]):
                    row += [theirs, likeness(own, theirs), first.common_extension(0, other, 0)]
                rows.append(row)
            types = [pa.int64(), pa.string()] + [pa.string(), pa.float64(), pa.int64()] * len(others)
            columns = list(zip(*rows)) if rows else [[] for _ in types]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(c, t) for c, t in zip(columns, types)], names=kept + names)

    schema = ", ".join([f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in kept] + made)
    return documents.select(*[f"`{c}`" for c in (*kept, text, *others)]).mapInArrow(compare, schema)
