"""Find passages of benchmark items in documents by winnowed word n-grams.

Documents and items are hashed word by word.  Of every window of consecutive
``GRAM``-word hashes the smallest is a fingerprint (Schleimer et al.,
"Winnowing", 2003), so two texts that share a span of ``window`` words share a
fingerprint inside it.  Fingerprints in common are extended word by word to
both sides; spans that reach the window length are hits.

Everything is built from DataFrame functions and stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 8
#: Estimated bytes of benchmark fingerprints up to which every executor gets all of them.
BROADCAST_BYTES = 64 << 20

_UPPER = "".join(map(chr, range(0x41, 0x5B)))
_SEPARATORS = "".join(chr(c) for c in range(0x80) if not (0x30 <= c <= 0x39 or 0x41 <= c <= 0x5A or 0x61 <= c <= 0x7A))
#: What stands between words: anything but digits, ASCII letters and characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    """64-bit hashes of the words of a text, A-Z in lower case."""
    plain = F.translate(text, _UPPER + _SEPARATORS, _UPPER.lower() + " " * len(_SEPARATORS))
    return F.transform(F.array_remove(F.split(F.coalesce(plain, F.lit("")), " "), ""), lambda w: F.xxhash64(w))


def _spans(frame: DataFrame, values: str, n: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace an array by the combinations of every ``n`` consecutive values.

    Spans of 1, 2, 4 ... values are put together by twos.  Each step is a
    projection of its own, which Spark keeps apart, so none is computed twice.
    """
    def join(frame: DataFrame, left: str, right: str, step: int, name: str) -> DataFrame:
        size = F.greatest(F.size(right) - step, F.lit(0))
        return frame.withColumn(name, F.zip_with(F.slice(left, 1, size), F.slice(right, step + 1, size), combine))

    kept = [c for c in frame.columns if c != values]
    widths, size = {1: values}, 1
    while 2 * size <= n:
        frame = join(frame, widths[size], widths[size], size, f"_{2 * size}")
        size *= 2
        widths[size] = f"_{size}"
    spans, rest = widths[size], n - size
    while rest:
        part = max(w for w in widths if w <= rest)
        frame = join(frame, spans, widths[part], size, f"_{size + part}")
        spans, size, rest = f"_{size + part}", size + part, rest - part
    return frame.select(*kept, F.col(spans).alias(values))


def _grams(frame: DataFrame, words: str, n: int, least: int) -> DataFrame:
    """Add ``grams`` to texts of at least ``least`` words: 31 bits of the hash of each n-gram, then its place in 32."""
    frame = _spans(frame.withColumn("grams", F.col(words)), "grams", n, lambda a, b: F.xxhash64(a, b))
    return frame.withColumn("grams", F.when(F.size(words) >= least, F.transform(
        "grams", lambda h, i: F.shiftleft(F.shiftrightunsigned(h, 33), 32).bitwiseOR(i))))


def _fingerprints(frame: DataFrame, words: str, window: int) -> DataFrame:
    """Put the winnowed grams of each text in ``grams``."""
    frame = _spans(_grams(frame, words, GRAM, window), "grams", window - GRAM + 1, lambda a, b: F.least(a, b))
    return frame.withColumn("grams", F.array_distinct("grams"))


def _split(frame: DataFrame) -> DataFrame:
    """One row per gram: its hash and position, and the other columns."""
    keep = [c for c in frame.columns if c != "grams"]
    return (frame.select(*keep, F.explode_outer("grams").alias("gram"))
            .select(*keep, F.shiftright("gram", 32).alias("hash"),
                    F.col("gram").bitwiseAND(0xFFFFFFFF).cast("int").alias("position")))


def _meet(texts: DataFrame, grams: Callable[[DataFrame], DataFrame], items: DataFrame, around: int) -> DataFrame:
    """Join the grams of ``texts`` (doc_id, text_key, text) with those of the items by hash.

    The gram's first word is number ``position`` of its text and number ``at``
    of ``words``.  Every executor gets the items only while they are small.
    Else hashes and positions alone are shuffled to find those in common, the
    text follows for documents that have some, and each of these grams takes
    ``around`` words to both sides along, not the whole text.
    """
    words = texts.select("doc_id", "text_key", _words("text").alias("words"))
    if items.count() * 256 <= BROADCAST_BYTES:
        return _split(grams(words)).withColumn("at", F.col("position")).join(F.broadcast(items), "hash")
    places = _split(grams(words).select("doc_id", "text_key", "grams"))
    common = (places.join(items.select("hash").distinct(), "hash", "left_semi")
              .groupBy(F.col("doc_id").alias("common_id"), F.col("text_key").alias("common_key"))
              .agg(F.collect_set(F.shiftleft("hash", 32).bitwiseOR(F.col("position"))).alias("grams")))
    chosen = texts.join(common, F.col("doc_id").eqNullSafe(F.col("common_id"))
                        & (F.col("text_key") == F.col("common_key")))
    first = F.greatest(F.col("position") - around, F.lit(0))
    return (_split(chosen.select("doc_id", "text_key", _words("text").alias("words"), "grams"))
            .select("doc_id", "text_key", "hash", "position", (F.col("position") - first).alias("at"),
                    F.slice("words", first + 1, 2 * around).alias("words"))
            .join(items, "hash"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13,
                       percent: int = 5) -> DataFrame:
    """Words of each document that lie in a passage of ``window`` words of a benchmark item.

    Words are maximal runs of digits, ASCII letters (A-Z as lower case) and
    characters beyond ASCII.  An item of fewer words than the window counts as
    one passage, an item without words never occurs.

    Returns one row per row of ``documents``: doc_id, n_words, n_hit, item_ids
    (sorted strings) and contaminated: some words are hit, and they are at
    least ``percent`` % of all.  A NULL text has no words.  Rows that repeat a
    doc_id are judged each by its own text; a NULL doc_id is kept.  An item_id
    that several rows have stands for all of them; NULL ones are not listed.
    """
    if window < GRAM:
        raise ValueError(f"the window has at least {GRAM} words")
    side = window - GRAM
    texts = documents.select(F.col("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words("text").alias("item_words"))

    theirs = _split(_fingerprints(items, "item_words", window)).select(
        "item_id", "hash", *[F.get("item_words", F.col("position") + d).alias(f"w{d + side}")
                             for d in range(-side, window)])
    pairs = _meet(texts, lambda frame: _fingerprints(frame, "words", window), theirs, window)

    def equal(d: int) -> Column:
        """Whether the words at this distance from the start of the fingerprint are there and equal."""
        return F.coalesce(F.get("words", F.col("at") + d) == F.col(f"w{d + side}"), F.lit(False))

    def reach(distances: range) -> Column:
        """How many words in a row are equal, going outwards."""
        found = F.lit(0)
        for d in reversed(distances):
            found = F.when(equal(d), found + 1).otherwise(0)
        return found

    inside = equal(0)
    for d in range(1, GRAM):
        inside = inside & equal(d)
    hits = (pairs.where(inside)
            .select("doc_id", "text_key", "item_id", (F.col("position") - reach(range(-1, -side - 1, -1))).alias("start"),
                    (F.col("position") + GRAM + reach(range(GRAM, window))).alias("stop"))
            .where(F.col("stop") - F.col("start") >= window))

    short = items.where((F.size("item_words") > 0) & (F.size("item_words") < window))
    for (n,) in short.select(F.size("item_words")).distinct().collect():
        whole = short.where(F.size("item_words") == n)
        hits = hits.unionByName(
            _meet(texts, lambda frame: _grams(frame, "words", n, n),
                  _split(_grams(whole, "item_words", n, n)).select("hash", "item_id", "item_words"), window)
            .where(F.slice("words", F.col("at") + 1, n) == F.col("item_words"))
            .select("doc_id", "text_key", "item_id", F.col("position").alias("start"),
                    (F.col("position") + n).alias("stop")))

    found = hits.groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.collect_set(F.struct("start", "stop")).alias("spans"))
    n_hit = F.size(F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["stop"] - 1)))))
    found = found.select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), "item_ids",
                         n_hit.cast("long").alias("n_hit"))
    counted = texts.select("doc_id", "text_key",
                           (F.size(F.split(F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit(" ")),
                                           BETWEEN_WORDS)) - 2).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (counted.join(found, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")),
                         "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated")))
