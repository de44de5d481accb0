"""Runs of repeating words against all periods of all stretches, on texts made up for the tests."""

import hashlib
import random
import re

import numpy as np

from shopflow.llm.periodic_runs import collapse_runs, lyndon_lengths, summarize_runs


def runs_by_trial(words, shortest=12):
    """For every period, the maximal stretches that keep it, if no smaller period holds there."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(shortest, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def texts():
    rng = random.Random(3)
    made = [None, "", " \n\t ", "one", "a " * 11, "a " * 12, "ab\x0bab " * 40, "é ü " * 9, "x y " * 6 + "x", "A a " * 4]
    for size in (12, 30, 60, 200):
        for letters in (1, 2, 3, 20):
            for _ in range(8):
                some = [rng.choice("abcdefghijklmnopqrst"[:letters]) for _ in range(rng.randrange(size))]
                made.append("  ".join(some + some[-rng.randrange(1, 9):] * rng.randrange(9)))
    return made + [made[-1], "the quick brown fox " * 30_000, " ".join(f"w{rng.randrange(9999)}" for _ in range(50_000))]


def test_lyndon_lengths_end_at_the_next_smaller_suffix():
    rng = np.random.default_rng(1)
    for _ in range(500):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(1, 25))
        word = text.tolist()
        expected = [next((j for j in range(i + 1, len(word)) if word[j:] < word[i:]), len(word)) - i
                    for i in range(len(word))]
        assert lyndon_lengths(text).tolist() == expected


def test_runs_and_collapsed_texts(spark):
    made = texts()
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(made)] + [(None, "b " * 20, 1, None)],
                                      "doc_id long, text string, runs int, n_words string")
    found = collapse_runs(documents.repartition(3)).collect()
    assert len(found) == len(made) + 1
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", "b " * 20 if row.doc_id is None else made[row.doc_id] or "")
        assert row.n_words == len(words)
        if len(words) < 1000:
            expected = runs_by_trial(words)
        else:
            expected = [(0, len(words), 4)] if words[0] == "the" else []
        assert [tuple(r) for r in row.runs] == expected, made[row.doc_id]
        dropped = {i for start, length, q in expected for i in range(start + q, start + length)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_summary_names_the_longest_run(spark):
    documents = spark.createDataFrame([(1, "a " * 12 + "b c " * 8 + "d " * 16), (2, None)], "doc_id long, text string")
    one, two = summarize_runs(collapse_runs(documents)).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (3, 12, 16, 2, 8000)
    assert one.runs_sha256 == hashlib.sha256(b"0,12,1\n12,16,2\n28,16,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b c d").hexdigest()
    assert tuple(two)[1:6] == (0, None, None, None, None)
    assert two.runs_sha256 == two.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_no_documents(spark):
    assert summarize_runs(collapse_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
