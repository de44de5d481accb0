"""Chains run over whole texts, whatever stretches they are worked on in."""

import itertools

import numpy as np

from shopflow.llm import language
from shopflow.llm.language import chain_marginals, identify_languages, train_language_model, word_features

RANDOM = np.random.default_rng(5)


def by_all_paths(scores, transition):
    """Probability of each label of each word, from the weight of every path there is."""
    chance = np.zeros_like(scores)
    for path in itertools.product(range(scores.shape[1]), repeat=len(scores)):
        weight = np.exp(scores[range(len(path)), path].sum() + transition[path[:-1], path[1:]].sum())
        chance[range(len(path)), path] += weight
    return chance / chance.sum(axis=1, keepdims=True)


def test_stretches_give_the_chances_of_the_whole_chain(monkeypatch):
    monkeypatch.setattr(language, "BLOCK", 2)
    table, transition = RANDOM.normal(0, 2, (20, 3)), RANDOM.normal(0, 1, (3, 3))
    texts = [RANDOM.integers(0, 20, n) for n in (8, 1, 3, 7, 4)]
    word, there, follows = [], [], []
    for text in texts:
        for at in range(0, len(text), 3):
            part = text[at:at + 3]
            word.append(np.pad(part, (0, 3 - len(part))))
            there.append(np.arange(3) < len(part))
            follows.append(at > 0)
    word, there, follows = map(np.array, (word, there, follows))
    found = np.concatenate([c for _, c in chain_marginals(table, word, there, follows, transition)])[there]
    expected = np.concatenate([by_all_paths(table[text], transition) for text in texts])
    np.testing.assert_allclose(found, expected, atol=1e-12)


def test_long_words_have_all_their_trigrams():
    word = "donaudampfschifffahrtsgesellschaft"
    assert len(word_features(word)) == 7 + len(word) - 2
    assert set(word_features("xyz")[7:]) <= set(word_features(word + "xyz"))


def test_odd_texts(spark):
    # Made-up texts: two languages, one text much longer than a stretch, others without letters.
    words = {"aa": "bala kala mala tala", "bb": "irpit orpit urpit erpit"}
    rows = [(i, f"{text} " * 30, lang) for i, (lang, text) in enumerate(list(words.items()) * 5)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), steps=60)
    odd = [(1, "kala mala " * 50_000), (2, "1234 ?"), (3, None), (4, ""), (5, "mala" * 20_000), (6, "urpit"), (6, "tala")]
    found = identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == [
        (1, "aa"), (2, "und"), (3, "und"), (4, "und"), (5, "aa"), (6, "aa"), (6, "bb")]
    assert {r.doc_id: sum(r.words_by_language.values()) for r in found if r.doc_id < 3} == {1: 100_000, 2: 0}
    assert identify_languages(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
