"""Find e-mail addresses, IP addresses, card and phone numbers in whole texts.

Rules find what is written in the usual way.  Their spans, rewritten in less
usual ways and mixed with other numbers, train a character tagger that finds
more.  The tagger reads overlapping windows around every digit and every ``@``
(each of these kinds holds one); where windows overlap, their tags are weighed
by how far inside a window they stand, and one best path over the whole stretch
settles the spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.char_tagger import CharTagger, character_classes, tag_probabilities, train_char_tagger
from shopflow.session import ship_package

KINDS = ("email", "ip", "card", "phone")
#: Tag 0 is none; kind k begins with tag 2k + 1 and goes on with 2k + 2.
TAGS = 2 * len(KINDS) + 1
IMPOSSIBLE = np.array([[b > 0 and b % 2 == 0 and a not in (b, b - 1) for b in range(TAGS)] for a in range(TAGS)])
WINDOW, STEP = 64, 32
#: Characters on both sides of a digit or ``@`` that are read with it.
AROUND = 32
#: Mean probability of a span's tags from which on it is reported.
SURE = 0.8

_SIGNAL = re.compile("[0-9@]")
_NOT_LOCAL = re.compile("[^A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile("[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes(kind: int, text: str) -> bool:
    """Whether what was found can be of its kind: ranges, numbers of digits and check digits."""
    if KINDS[kind] == "email":
        return bool(re.search(r"[A-Za-z0-9]\W*@\W*[A-Za-z0-9]+\W*\.", text))
    if KINDS[kind] == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)
    digits = _digits(text)
    if KINDS[kind] == "phone":
        return 8 <= len(digits) <= 15
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))] if 16 <= len(digits) <= 19 else [1]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """Spans in the usual notation by kind, then start; spans of different kinds may overlap."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        if domain:
            while start > done and not _NOT_LOCAL.match(text, start - 1):
                start -= 1
        done = at + 1
        if start < at:
            found.append(Span(0, start, domain.end()))
            done = domain.end()
        at = text.find("@", done)
    for kind, pattern in enumerate((_IP, _CARD, _PHONE), 1):
        found += [Span(kind, *m.span()) for m in pattern.finditer(text) if _passes(kind, m.group())]
    return found


def stretches(text: str) -> list[tuple[int, int]]:
    """Parts of the text around its digits and ``@`` signs, in order and apart."""
    found: list[list[int]] = []
    for m in _SIGNAL.finditer(text):
        if found and m.start() - AROUND <= found[-1][1]:
            found[-1][1] = m.end() + AROUND
        else:
            found.append([max(0, m.start() - AROUND), m.end() + AROUND])
    return [(start, min(end, len(text))) for start, end in found]


def _other_notation(kind: int, value: str, random: np.random.Generator) -> str:
    """A span's text as people also write it."""
    def pick(*options: str) -> str:
        return options[random.integers(len(options))]

    if KINDS[kind] == "email":
        return value.replace("@", pick(" @ ", "@ ", " @", "(@)", "[@]")).replace(".", pick(".", ".", " . "))
    if KINDS[kind] == "ip":
        return value.replace(".", pick(" . ", "[.]", ". ", "(.)"))
    digits = _digits(value)
    if KINDS[kind] == "card":
        return pick(".", "/", "  ", " - ", "_").join(digits[i:i + 4] for i in range(0, len(digits), 4))
    groups = re.findall("[0-9]+", value) if random.random() < 0.5 else re.findall("[0-9]{1,4}", digits)
    return pick("", "", "(", "00", "+") + pick(" ", "-", ".", "/", " / ", ") ").join(groups)


def _other_number(random: np.random.Generator) -> str:
    """A number that names nobody: an amount, a date, a time, a version, a range or a code."""
    a, b, c, d = random.integers(1, 60, 4)
    code = random.bytes(12).hex()[:random.integers(6, 24)]
    shapes = (f"{a * b * c}", f"{a}.{b}", f"{a},{b:03}.{c:02}", f"20{a:02}-{b % 12 + 1:02}-{c % 28 + 1:02}",
              f"{c % 28 + 1}.{b % 12 + 1}.20{a:02}", f"{a % 24:02}:{b:02}:{c:02}", f"v{a}.{b}.{c}", f"{a}-{b}", f"{a}%",
              f"20{a:02}-{b % 12 + 1:02}-{c % 28 + 1:02} {a % 24:02}:{b:02}:{d:02}", f"{a} x {b} x {c}", code, f'"{code}"',
              f"#{a * b * c * d}", f"@{code}", f"{random.integers(10 ** 9, 10 ** 17)}")
    return shapes[random.integers(len(shapes))]


def train_personal_data_model(documents: DataFrame, per_kind: int = 400, steps: int = 400) -> CharTagger | None:
    """Learn from at most ``per_kind`` different places of each kind that the rules find, and of none.

    None without any such place: then the rules stand alone.
    """
    ship_package(documents.sparkSession)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                spans = rule_spans(text)
                tags = np.zeros(len(text), np.uint8)
                for kind, start, end in reversed(spans):
                    tags[start:end] = 2 * kind + 2
                rest = next((m for m in _SIGNAL.finditer(text) if not tags[m.start()]), None)
                for kind, start, end in [*spans, *([Span(-1, *rest.span())] if rest else [])]:
                    if end - start < WINDOW and (kind < 0 or (tags[start:end] == 2 * kind + 2).all()):
                        low = max(0, start - AROUND)
                        high = end + AROUND
                        # Other spans nearby would be cut or unlabelled, so the surroundings end there.
                        low = max([low, *(s.end for s in spans if low < s.end <= start)])
                        high = min([high, *(s.start for s in spans if end <= s.start < high)])
                        rows.append((kind, text[low:start], text[start:end], text[end:high]))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.string(), pa.string(), pa.string()))],
                    names=["kind", "left", "span", "right"])

    found = (documents.where(F.col("text").rlike(_SIGNAL.pattern)).select("text")
             .mapInArrow(places, "kind int, left string, span string, right string").distinct())
    order = Window.partitionBy("kind").orderBy(F.xxhash64("left", "span", "right"), "left", "span", "right")
    sample = found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_kind).collect()
    by_kind = [sorted((r.left, r.span, r.right) for r in sample if r.kind == kind) for kind in range(-1, len(KINDS))]
    known = [kind for kind, rows in enumerate(by_kind, -1) if rows]
    if not any(kind >= 0 for kind in known):
        return None

    def draw(random: np.random.Generator, size: int = 64) -> tuple[np.ndarray, np.ndarray]:
        windows, tags = np.zeros((size, WINDOW), np.int64), np.zeros((size, WINDOW), np.int64)
        for row in range(size):
            kind = known[random.integers(len(known))]
            left, span, right = by_kind[kind + 1][random.integers(len(by_kind[kind + 1]))]
            chance = random.random()
            if kind < 0 or chance < 0.25:
                kind, span = -1, span if kind < 0 and chance < 0.5 else _other_number(random)
            elif chance < 0.7:
                span = _other_notation(kind, span, random)
            tag = np.zeros(len(left) + len(span) + len(right), np.int64)
            if kind >= 0:
                tag[len(left):len(left) + len(span)] = 2 * kind + 2
                tag[len(left)] = 2 * kind + 1
            at = random.integers(max(1, len(tag) - WINDOW // 2))
            classes = character_classes(left + span + right)[at:at + WINDOW]
            windows[row, :len(classes)], tags[row, :len(classes)] = classes, tag[at:at + WINDOW]
        return windows, tags

    return train_char_tagger(draw, TAGS, IMPOSSIBLE, steps=steps)


def _blended(model: CharTagger, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Probabilities of the tags for stretches in a row, from all windows that a character is in."""
    count = np.maximum(1, -(-(sizes - WINDOW) // STEP) + 1)
    ends = np.cumsum(sizes)
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    first, end = np.repeat(ends - sizes, count) + number * STEP, np.repeat(ends, count)
    inside = np.minimum(np.arange(WINDOW) + 1, WINDOW - np.arange(WINDOW)).astype(np.float32)
    total, weight = np.zeros((len(classes), TAGS), np.float32), np.zeros(len(classes), np.float32)
    for parity in (0, 1):
        # Windows two steps apart do not overlap.
        chosen = np.flatnonzero(number % 2 == parity)
        for at in range(0, len(chosen), 512):
            some = chosen[at:at + 512]
            place = first[some, None] + np.arange(WINDOW)
            there = place < end[some, None]
            windows = np.where(there, classes[np.minimum(place, len(classes) - 1)], 0)
            row, column = np.nonzero(there)
            total[place[there]] += tag_probabilities(model, windows)[row, column] * inside[column, None]
            weight[place[there]] += inside[column]
    return total / weight[:, None]


def _best_path(chance: np.ndarray) -> np.ndarray:
    """The likeliest sequence of tags in which every span begins as it should."""
    scores = np.log(np.maximum(chance, 1e-6))
    barred = np.where(IMPOSSIBLE, -1e9, 0.0)
    best, came = scores[0] + np.where(IMPOSSIBLE[0], -1e9, 0.0), np.zeros(chance.shape, np.int64)
    for t in range(1, len(scores)):
        paths = best[:, None] + barred
        came[t] = paths.argmax(axis=0)
        best = paths.max(axis=0) + scores[t]
    path = np.empty(len(scores), np.int64)
    path[-1] = best.argmax()
    for t in range(len(scores) - 1, 0, -1):
        path[t - 1] = came[t, path[t]]
    return path


def _tagged_spans(text: str, start: int, chance: np.ndarray) -> Iterator[Span]:
    """Spans that the tagger is sure of in one stretch of a text."""
    if chance[:, 0].min() > 0.5:
        return
    path = _best_path(chance)
    for begin in np.flatnonzero(path % 2):
        kind, end = int(path[begin] - 1) // 2, int(begin) + 1
        while end < len(path) and path[end] == path[begin] + 1:
            end += 1
        if chance[np.arange(begin, end), path[begin:end]].mean() >= SURE:
            value = text[start + begin:start + end]
            low = start + int(begin) + len(value) - len(value.lstrip())
            if value.strip() and _passes(kind, value):
                yield Span(kind, low, low + len(value.strip()))


def find_personal_data(documents: DataFrame, model: CharTagger | None) -> DataFrame:
    """Spans of personal data in every whole text.

    Returns doc_id and spans: an array of kind, start, end (code points, end
    exclusive) and by_rule, by kind in the order of ``KINDS``, then start; one
    row per row of ``documents``.  What a rule finds is always there; the tagger
    adds spans that overlap none of those.  A NULL or empty text has no spans.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
            waiting: list[tuple[int, str, int, np.ndarray]] = []

            def settle() -> None:
                sizes = np.array([len(classes) for *_, classes in waiting])
                chance = _blended(shared.value, np.concatenate([w[3] for w in waiting]), sizes)
                for (row, text, start, _), end, size in zip(waiting, np.cumsum(sizes), sizes):
                    for s in _tagged_spans(text, start, chance[end - size:end]):
                        if all(s.end <= f[1] or f[2] <= s.start for f in found[row]):
                            found[row].append((*s, False))
                waiting.clear()

            held = 0
            for row, value in enumerate(batch.column("text")):
                text = value.as_py() or ""
                if not _SIGNAL.search(text):
                    continue
                found[row] = [(*s, True) for s in rule_spans(text)]
                for start, end in stretches(text) if shared.value else ():
                    waiting.append((row, text, start, character_classes(text[start:end])))
                    held += end - start
                if held > 1 << 18:
                    settle()
                    held = 0
            if waiting:
                settle()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(
                [[{"kind": KINDS[k], "start": a, "end": b, "by_rule": r} for k, a, b, r in sorted(spans)]
                 for spans in found],
                pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                    ("by_rule", pa.bool_())])))], names=["doc_id", "spans"])

    schema = T.StructType([documents.schema["doc_id"], *T.StructType.fromDDL(
        "spans array<struct<kind:string,start:long,end:long,by_rule:boolean>>")])
    return documents.select("doc_id", "text").mapInArrow(find, schema)


def summarize_spans(found: DataFrame) -> DataFrame:
    """Spans found by rule counted by kind, and digests, one row per row of ``find_personal_data``.

    Spans are written ``kind:start:end`` and joined by commas: those found by
    rule as a hash (base_sha256), and all of them (spans).
    """
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["by_rule"])
    return found.select(
        "doc_id", *[count(base, kind) for kind in KINDS],
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
