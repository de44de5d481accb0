"""Label the words of code-switched text with their languages by a linear-chain CRF.

Each word is described by its affixes, its letter trigrams and itself (the
lexicon); learned transitions say how readily a text switches.  The
forward-backward algorithm gives every word its probability in each language,
and a text's language is the one with the largest share.
"""

from __future__ import annotations

import functools
import re
import sys
import unicodedata
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import ship_package

BUCKETS = 1 << 17
#: Words of a text that are worked on side by side with those of other stretches; chains run on over them.
STRETCH = 64
#: Stretches that are labelled at once.
BLOCK = 4096
#: Words whose scores a worker remembers.
REMEMBERED = 600_000
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    emission: np.ndarray
    transition: np.ndarray


@functools.cache
def _word_pattern(last: int) -> re.Pattern:
    """Letters with the marks that belong to them, such as vowel signs, among code points up to ``last``."""
    kinds = "".join(unicodedata.category(chr(c))[0] for c in range(last + 1))
    letters, marks = ("".join(f"\\U{m.start():08x}-\\U{m.end() - 1:08x}" for m in re.finditer(f"{kind}+", kinds))
                      for kind in "LM")
    return re.compile(f"[{letters}][{letters}{marks}]*")


def words_of(text: str) -> list[str]:
    """Words of a text in lower case; only letters make a word."""
    text = text.lower()
    # The pattern for code points of two bytes is nine times as fast as that for all.
    short = len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text)
    return _word_pattern(0xFFFF if short else sys.maxunicode).findall(text)


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word, over its UTF-8 bytes: the word, its affixes and all its trigrams."""
    data = word.encode()
    crc, size = zlib.crc32, len(data)
    found = [crc(data, 1), crc(data[:2], 2), crc(data[:3], 2), crc(data[:4], 2),
             crc(data[-2:], 3), crc(data[-3:], 3), crc(data[-4:], 3)]
    found += [crc(data[i:i + 3]) for i in range(size - 2)]
    return [f % BUCKETS for f in found]


def _features_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The features of several words in one array, and where those of each word start."""
    found = [word_features(w) for w in words]
    sizes = np.array([len(f) for f in found])
    return np.array([f for own in found for f in own], np.int64), np.cumsum(sizes) - sizes


def marginals(scores: np.ndarray, transition: np.ndarray, there: np.ndarray, with_pairs: bool = False,
              before: np.ndarray | float = 1.0, after: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over stretches (stretch, word, language) of emission scores.

    ``there`` (stretch, word) tells words from padding at the end.  ``before``
    and ``after`` (stretch, language) weigh the languages of the first and the
    last word by what the text has around the stretch.  Returns the probability
    of each language for each word and, if asked for, the summed probabilities
    of each pair of neighbours.
    """
    emission = np.exp(scores - scores.max(axis=2, keepdims=True))
    switch = np.exp(transition).astype(emission.dtype)
    forward, backward = np.empty_like(emission), np.ones_like(emission)
    last = emission.shape[1] - 1
    backward[:, last] = after
    first = emission[:, 0] * before
    forward[:, 0] = first / first.sum(axis=1, keepdims=True)
    for t in range(1, last + 1):
        step = (forward[:, t - 1] @ switch) * emission[:, t]
        forward[:, t] = np.where(there[:, t, None], step / step.sum(axis=1, keepdims=True), forward[:, t - 1])
    pairs = np.zeros_like(transition)
    for t in range(last - 1, -1, -1):
        ahead = emission[:, t + 1] * backward[:, t + 1]
        step = ahead @ switch.T
        if with_pairs:
            joint = forward[:, t, :, None] * switch * ahead[:, None, :] * there[:, t + 1, None, None]
            pairs += (joint / np.maximum(joint.sum(axis=(1, 2), keepdims=True), 1e-300)).sum(axis=0)
        backward[:, t] = np.where(there[:, t + 1, None], step / step.sum(axis=1, keepdims=True), 1.0)
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True), pairs


def _surroundings(table: np.ndarray, word: np.ndarray, there: np.ndarray, follows: np.ndarray,
                  transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the rest of its text says about the first and the last word of each stretch.

    A stretch as a whole leads from the language of its first word to that of
    its last one by a small matrix, so a text is walked stretch by stretch.
    """
    n = table.shape[1]
    switch = np.exp(transition).astype(table.dtype)
    through = np.empty((len(word), n, n), table.dtype)
    for k in range(0, len(word), BLOCK):
        # The stretches come last, so that numpy runs along them: (word, language, stretch).
        scores = np.ascontiguousarray(table[word[k:k + BLOCK]].transpose(1, 2, 0))
        emission = np.exp(scores - scores.max(axis=1, keepdims=True))
        real = np.ascontiguousarray(there[k:k + BLOCK].T)
        product = np.eye(n, dtype=table.dtype)[:, :, None] * emission[0, :, None]
        for t in range(1, len(emission)):
            step = (switch.T @ product.reshape(n, -1)).reshape(product.shape) * emission[t, :, None]
            step /= step.max(axis=(0, 1))
            product = step if real[t].all() else np.where(real[t], step, product)
        through[k:k + BLOCK] = product.transpose(2, 1, 0)
    before, after = np.ones((2, len(word), n), table.dtype)
    later = np.flatnonzero(follows)
    for r in later:
        reached = before[r - 1] @ through[r - 1] @ switch
        before[r] = reached / reached.sum()
    for r in later[::-1]:
        reached = switch @ (through[r] @ after[r])
        after[r - 1] = reached / reached.sum()
    return before, after


def chain_marginals(table: np.ndarray, word: np.ndarray, there: np.ndarray, follows: np.ndarray,
                    transition: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Probabilities of each language for every word of whole texts, some stretches at a time.

    ``word`` (stretch, word) are rows of the score ``table``; ``follows`` says
    which stretches go on with the text of the stretch before.
    """
    before, after = _surroundings(table, word, there, follows, transition)
    for k in range(0, len(word), BLOCK):
        some = slice(k, k + BLOCK)
        yield some, marginals(table[word[some]], transition, there[some], before=before[some], after=after[some])[0]


def train_language_model(documents: DataFrame, per_language: int = 400, characters: int = 600,
                         steps: int = 400) -> LanguageModel:
    """Learn from about ``per_language`` passages of ``characters`` characters of each language.

    Takes text and lang of ``documents`` where both are there; passages come
    from anywhere in the texts, each with the same chance.  They are mixed into
    sequences that switch between languages, so transitions are learned too.
    Without any such text the model has no languages.
    """
    ship_package(documents.sparkSession)
    known = documents.where("lang is not null and text is not null").select("lang", "text")
    passages = F.ceil(F.length("text") / characters)
    shares = {r.lang: per_language / max(1, r.n) for r in known.groupBy("lang").agg(F.sum(passages).alias("n")).collect()}

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng([1, TaskContext.get().partitionId()])
        for batch in batches:
            langs, texts = batch.column("lang").to_pylist(), batch.column("text")
            number = -(-pc.utf8_length(texts).to_numpy() // characters)
            row = np.repeat(np.arange(len(langs)), number)
            chosen = np.flatnonzero(random.random(len(row)) < np.array([shares[lang] for lang in langs])[row])
            found = []
            for r, start in zip(row[chosen], (chosen - (np.cumsum(number) - number)[row[chosen]]) * characters):
                text = texts[r].as_py()
                words = words_of(text[start:start + characters])
                # Words at the borders may be cut.
                whole = words[int(start > 0):len(words) - int(start + characters < len(text))]
                found.append((langs[r], whole or words))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([words for _, words in found], pa.list_(pa.string()))], names=["lang", "words"])

    sample = known.mapInArrow(pick, "lang string, words array<string>").collect()
    stretches: dict[str, list[str]] = {}
    for row in sorted(sample, key=lambda r: (r.lang, r.words)):
        stretches.setdefault(row.lang, []).extend(row.words)
    languages = sorted(lang for lang, found in stretches.items() if found)
    n = max(1, len(languages))
    emission, transition = np.zeros((BUCKETS, n)), np.zeros((n, n))
    if n < 2:
        return LanguageModel(languages, emission, transition)
    vocabulary = {w: i for i, w in enumerate(sorted({w for lang in languages for w in stretches[lang]}))}
    features, starts = _features_of(list(vocabulary))
    sizes = np.diff(np.append(starts, len(features)))
    texts = [np.array([vocabulary[w] for w in stretches[lang]]) for lang in languages]
    random = np.random.default_rng(0)
    size, length = 64, 32
    squares, squares_t = np.full_like(emission, 1e-2), np.full_like(transition, 1e-2)
    there = np.ones((size, length), bool)
    for _ in range(steps):
        path = random.integers(0, n, (size, length))
        stays = random.random((size, length)) > 0.1
        stays[:, 0] = False
        path = np.take_along_axis(path, np.maximum.accumulate(np.where(stays, 0, np.arange(length)), axis=1), axis=1)
        offsets = np.stack([random.integers(0, len(t), size) for t in texts], axis=1)
        word = np.empty_like(path)
        for k, text in enumerate(texts):
            place = (offsets[:, k, None] + np.arange(length)) % len(text)
            word[path == k] = text[place][path == k]
        own, place = np.unique(word, return_inverse=True)
        first = np.cumsum(sizes[own]) - sizes[own]
        feature = features[np.repeat(starts[own] - first, sizes[own]) + np.arange(sizes[own].sum())]
        scores = np.add.reduceat(emission[feature], first)[place.reshape(path.shape)]
        chance, pairs = marginals(scores, transition, there, with_pairs=True)
        np.subtract.at(chance, (*np.indices(path.shape), path), 1)
        np.subtract.at(pairs, (path[:, :-1], path[:, 1:]), 1)
        by_word = np.zeros((len(own), n))
        np.add.at(by_word, place.reshape(-1), chance.reshape(-1, n))
        used, where = np.unique(feature, return_inverse=True)
        gradient = np.zeros((len(used), n))
        np.add.at(gradient, where, np.repeat(by_word, sizes[own], axis=0))
        gradient = gradient / size + 1e-4 * emission[used]
        squares[used] += gradient ** 2
        emission[used] -= 0.2 * gradient / np.sqrt(squares[used])
        squares_t += (pairs / size) ** 2
        transition -= 0.2 * pairs / size / np.sqrt(squares_t)
    return LanguageModel(languages, emission.astype(np.float32), transition.astype(np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The main language of every whole text, and how its words divide.

    Returns doc_id, lang_pred, score (the language's mean probability over all
    words) and words_by_language (words most likely in each), one row per row
    of ``documents``.  A text that is NULL or has no letter is ``und`` with
    score 0, and so is every text if the model has no languages.  Only the text
    counts.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, emission, transition = shared.value
        n = max(1, len(languages))
        number: dict[str, int] = {}
        table = np.zeros((1024, n), np.float32)
        for batch in batches:
            shares, counts, sizes = [], [], []
            for at in range(0, batch.num_rows, 500):
                texts = [words_of(t.as_py() or "") for t in batch.column("text")[at:at + 500]]
                if len(number) > REMEMBERED:
                    number.clear()
                new = list({w for words in texts for w in words if w not in number})
                if new:
                    number.update(zip(new, range(len(number), len(number) + len(new))))
                    while len(number) > len(table):
                        table = np.concatenate([table, np.zeros_like(table)])
                    for k in range(0, len(new), 10_000):
                        some = new[k:k + 10_000]
                        feature, first = _features_of(some)
                        table[number[some[0]]:number[some[0]] + len(some)] = np.add.reduceat(emission[feature], first)
                size = np.array([len(t) for t in texts])
                rows = -(-size // STRETCH)
                first = np.concatenate([[0], np.cumsum(rows)])
                word = np.zeros((first[-1], STRETCH), np.int64)
                there = np.zeros((first[-1], STRETCH), bool)
                for words, row in zip(texts, first):
                    there.reshape(-1)[row * STRETCH:row * STRETCH + len(words)] = True
                    word.reshape(-1)[row * STRETCH:row * STRETCH + len(words)] = [number[w] for w in words]
                text = np.repeat(np.arange(len(texts)), rows)
                share, count = np.zeros((len(texts), n)), np.zeros((len(texts), n), np.int64)
                follows = np.diff(text, prepend=-1) == 0
                for some, chance in chain_marginals(table, word, there, follows, transition):
                    real = there[some, :, None]
                    np.add.at(share, text[some], (chance * real).sum(axis=1))
                    likely = chance.argmax(axis=2)[:, :, None] == np.arange(n)
                    np.add.at(count, text[some], (likely & real).sum(axis=1))
                shares.append(share / np.maximum(size, 1)[:, None])
                counts.append(count)
                sizes.append(size)
            if not shares:
                continue
            share, count, size = map(np.concatenate, (shares, counts, sizes))
            best = share.argmax(axis=1)
            named = (size > 0) & bool(languages)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([languages[b] if ok else UNKNOWN for b, ok in zip(best, named)], pa.string()),
                pa.array(np.where(named, np.clip(share.max(axis=1), 0, 1), 0.0)),
                pa.array([[(lang, int(c)) for lang, c in zip(languages, row) if c] for row in count],
                         pa.map_(pa.string(), pa.int64())),
            ], names=["doc_id", "lang_pred", "score", "words_by_language"])

    ids = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        label, f"doc_id {ids}, lang_pred string, score double, words_by_language map<string,bigint>")
