"""Operators on training text against plain Python versions, on rows made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from shopflow.llm import chat, decontamination, near_duplicates, packing
from shopflow.llm.decontamination import find_contamination
from shopflow.llm.fingerprints import PrefixHashes, compare_texts
from shopflow.llm.language import identify_languages, train_language_model, words_of
from shopflow.llm.near_duplicates import near_duplicate_groups
from shopflow.llm.packing import pack_documents
from shopflow.llm.repeated_sentences import remove_repeated_sentences
from shopflow.llm.repeated_substrings import remove_repeated_substrings
from shopflow.llm.shared_keys import shared_keys
from shopflow.llm.suffix_sort import suffix_array
from shopflow.llm.tokens import PieceIds, count_tokens, tokenizer_json
from shopflow.llm.toxicity import score_toxicity, train_toxicity_model

SCHEMA = "doc_id long, text string, keys string, n_removed string"


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def corpus():
    """Copies, near copies, shared passages and odd texts (made up)."""
    rng = random.Random(5)
    texts = []
    for _ in range(25):
        base = words(rng, rng.randrange(30, 120))
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            changed = list(base)
            for _ in range(rng.randrange(4)):
                changed[rng.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed))
    passage = ". ".join(" ".join(words(rng, 9)) for _ in range(8)) + "."
    texts += [f"{' '.join(words(rng, 20))}. {passage} {' '.join(words(rng, 20))}" for _ in range(6)]
    texts += [None, "", "   \n", "one", "one", "ONE", "zwei  drei", "é" * 70, "é" * 70 + "x", "a" * 300, "a" * 200,
              "\x00\x1f   \U0001F600 fin", texts[0], texts[0].upper(), " ".join(words(rng, 4000)),
              "<|endoftext|> and  <|endoftext|>", "It's  the 3rd\n\n day , isn't it?"]
    return [(i, t, "k", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def test_near_duplicate_groups(spark, rows, documents):
    sets = {i: shingles(t) for i, t, *_ in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((root(i), root(j)))
                group[y] = x
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents).collect()}
    assert got == {i: (len(s), root(i)) for i, s in sets.items()}
    assert near_duplicate_groups(empty(spark)).count() == 0


def test_near_duplicate_tiles_can_be_split(rows, documents, monkeypatch):
    whole = sorted(near_duplicate_groups(documents).collect())
    monkeypatch.setattr(near_duplicates, "TILE_HASHES", 150)
    assert sorted(near_duplicate_groups(documents).collect()) == whole


def test_rows_without_id_or_with_the_same_id(spark):
    text = " ".join(f"t{i}" for i in range(40))
    frame = spark.createDataFrame([(None, text, "", ""), (3, text, "", ""), (3, text, "", ""), (1, text, "", "")], SCHEMA)
    groups = near_duplicate_groups(frame).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in groups) == [(-1, -1), (1, 1), (3, 1), (3, 1)]
    left = remove_repeated_substrings(frame).collect()
    assert sorted((r.doc_id or -1, r.n_removed) for r in left) == [(-1, 0), (1, 0), (3, len(text)), (3, len(text))]


def test_suffix_array():
    rng = np.random.default_rng(0)
    for n in range(1, 120):
        text = np.append(rng.integers(1, [2, 3, 6, 400][n % 4], n), 0)
        assert suffix_array(text).tolist() == sorted(range(n + 1), key=lambda i: text[i:].tolist())


def test_repeated_substrings(spark, rows, documents):
    first, expected = {}, {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            if first.setdefault(data[p:p + 50], i) < i:
                gone[p:p + 50] = True
        expected[i] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
                       bytes(np.frombuffer(data, np.uint8)[~gone]))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in remove_repeated_substrings(documents).collect()}
    assert got == expected
    assert remove_repeated_substrings(empty(spark)).count() == 0


def test_repeated_sentences(spark):
    def talk(name, n):  # made-up sentences
        return " ".join(f"{name}{k} has some more words to say here." for k in range(n))

    frame = spark.createDataFrame([
        (1, talk("a", 6), "k", ""), (2, f"My own start. {talk('a', 6)} My own end.", "k", ""), (3, talk("b", 5), "k", ""),
        (4, None, "k", ""), (5, "", "k", ""), (6, talk("a", 6), "k", ""), (None, talk("a", 6), "k", ""),
        (7, talk("c", 4) + " " + talk("d", 3) + " " + talk("c", 4), "k", "")], SCHEMA)
    got = {r.doc_id: r for r in remove_repeated_sentences(frame).collect()}
    assert got[1].text == talk("a", 6) and got[3].text == talk("b", 5) and got[None].text == talk("a", 6)
    assert got[2].text == "My own start. My own end." and got[2].n_removed == 6
    assert got[4].text is None and got[5].text == "" and got[6].text == "" and got[6].keys == "k"
    assert got[7].text.strip() == talk("c", 4) + " " + talk("d", 3)
    assert remove_repeated_sentences(empty(spark)).count() == 0


def test_passages_that_start_and_end_within_sentences(spark):
    rng = random.Random(11)

    def own(n):  # made-up text with sentences of any length
        return [w + "." * (rng.random() < 0.06) for w in words(rng, n, 10 ** 9)]

    passages = [own(50 + k % 40) for k in range(200)] + [["na"] * 296, ["ha", "he"] * 60]
    texts = {1000 * copy + k: own(rng.randrange(30)) + p + own(rng.randrange(30))
             for k, p in enumerate(passages) for copy in range(2)}
    frame = spark.createDataFrame([(i, " ".join(t), "k", "") for i, t in texts.items()], SCHEMA)
    left = {r.doc_id: r.text.split() for r in remove_repeated_sentences(frame).collect()}
    for k, p in enumerate(passages[:200]):
        assert set(p) <= set(left[k])
        # From the first sentence that starts behind 15 words to the last that ends 15 words before the end.
        ends = [i + 1 for i, w in enumerate(p[:-15]) if w.endswith(".") and i >= 14]
        inner = p[ends[0]:ends[-1]] if len(ends) > 1 else []
        assert not set(inner) & set(left[1000 + k])
        assert len(left[1000 + k]) < len(texts[1000 + k])
    assert left[1200].count("na") <= 30 and left[1201].count("ha") <= 15


def test_sentences_go_as_a_whole(spark):
    """A sentence that is repeated in part stays complete beside whole ones that go."""
    rng = random.Random(12)
    shared = [" ".join(words(rng, 20, 10 ** 9)) + "." for _ in range(4)]
    first = " ".join(shared)
    second = "A start that is new, but " + first + " " + " ".join(shared[0].split()[:12]) + " goes on in its own way."
    frame = spark.createDataFrame([(1, first, "k", ""), (2, second, "k", "")], SCHEMA)
    rows = {r.doc_id: r for r in remove_repeated_sentences(frame).collect()}
    assert rows[1].text == first and rows[1].n_sentences == 4 and rows[1].n_removed == 0
    assert rows[2].text == second.replace(" ".join(shared[1:]) + " ", "")
    assert (rows[2].n_sentences, rows[2].n_removed) == (5, 3)


def test_shared_keys_are_sent_once_per_pair_of_partitions(spark):
    """However many documents share keys, rows between the steps follow the partitions alone."""
    documents = spark.range(3000).selectExpr("id as doc_id", "repeat(concat('w', id % 7, ' '), 30) as text")

    def extract(data, offsets):
        return np.repeat(np.arange(40, dtype=np.uint64), len(offsets) - 1), np.tile(np.arange(len(offsets) - 1), 40)

    found = shared_keys(documents, extract, earlier_only=True)
    assert {r.doc_id: len(r.keys) for r in found.collect()} == {i: 320 for i in range(1, 3000)}


def test_ids_of_capitals_beside_other_scripts():
    """Lower case comes before the split into pieces, whatever characters stand nearby (made-up texts)."""
    tokenizer = tokenizer_json("word_bpe_49k.json")
    ids, plain = PieceIds(tokenizer, spaces=False), Tokenizer.from_str(tokenizer)
    rng = random.Random(4)
    texts = ["Hello — World", "It\u2019s ÉTÉ \U0001F600 Now", "İstanbul ẞ ǅ Ω"]
    texts += ["".join(rng.choice("ABcdÉéßİı—’\U0001F600 .'1") for _ in range(12)) for _ in range(3000)]
    for text in texts:
        expected = np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert ids.ids(text) == expected, text


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, -1])
def test_contamination(spark, rows, documents, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    items = [(1, " ".join(rows[0][1].split()[3:20])), (2, rows[30][1]), (3, "Zwei, drei"), (4, None), (5, "!?"), (2, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item, text in items:
        w = split(text)
        for i in range(max(0, len(w) - min(13, len(w))) + 1 if w else 0):
            windows[tuple(w[i:i + 13])].add(str(item))
    expected = {}
    for i, text, *_ in rows:
        w, hit, found = split(text), set(), set()
        for n in {len(x) for x in windows}:
            for p in range(len(w) - n + 1):
                if tuple(w[p:p + n]) in windows:
                    hit |= set(range(p, p + n))
                    found |= windows[tuple(w[p:p + n])]
        expected[i] = (len(w), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(w))
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated)
           for r in find_contamination(documents, benchmark).collect()}
    assert got == expected
    assert find_contamination(empty(spark), benchmark).count() == 0


def test_token_counts_and_packing(spark, rows, documents):
    by_bytes, by_words = (Tokenizer.from_str(tokenizer_json(f)) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents, "byte_bpe_50k.json").collect()}
    assert got == {i: (len((t or "").encode()), len(by_bytes.encode(t or "", add_special_tokens=False).ids))
                   for i, t, *_ in rows}
    pieces = pack_documents(documents, "word_bpe_49k.json", capacity=256).collect()
    expected = Counter()
    for i, text, *_ in rows:
        ids = by_words.encode(text or "", add_special_tokens=False).ids + [1]
        for k, at in enumerate(range(0, len(ids), 256)):
            part = np.array(ids[at:at + 256], "<u4")
            expected[i, k, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in pieces) == expected
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.1 * sum(r.length for r in pieces) / 256 + 1
    assert count_tokens(empty(spark), "byte_bpe_50k.json").count() == 0
    assert pack_documents(empty(spark), "word_bpe_49k.json").count() == 0


def test_packing_plan_places_every_piece_once():
    rng = np.random.default_rng(1)
    for _ in range(60):
        counts = np.zeros(513, np.int64)
        counts[rng.integers(1, 513, rng.integers(0, 60))] = rng.integers(1, 90)
        used, placed = defaultdict(list), np.zeros(513, np.int64)
        for r in sorted(packing.plan(counts, 512)):
            assert r.first == placed[r.length] and r.count % r.each == 0
            placed[r.length] += r.count
            for k in range(r.count):
                used[r.sequence + k // r.each].append((r.offset + k % r.each * r.length, r.length))
        assert (placed == counts).all()
        for parts in used.values():
            ends = [0] + [a + n for a, n in sorted(parts)]
            assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 512


def test_chat_format_round_trip(spark):
    tricky = ["", None, "<|endoftext|>", "\\### Assistant: </turn> ok", "####\\#", " lead and trail ", "\n\n", "é😀", "\\\\<\\|"]
    rows = [(c, t, ("user", "assistant", None, "sys###tem")[(c + t) % 4], tricky[(c * 5 + t) % len(tricky)])
            for c in range(9) for t in range(c + 1)] + [(None, 1, "assistant", "x")]  # made-up turns
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(frame, "byte_bpe_50k.json")
    turns = defaultdict(list)
    for c, _, role, text in rows:
        turns[c].append((role or "", text or ""))
    expected = {}
    for c, said in turns.items():
        loss = "".join(t for r, t in said if r == "assistant")
        expected[c] = (len(said), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest(),
                       len(loss), hashlib.sha256(loss.encode()).hexdigest())
    got = {r.conv_id: tuple(r)[1:5] for r in chat.summarize_formatted(formatted, "byte_bpe_50k.json").collect()}
    assert got == expected


def test_prefix_hashes(spark, documents):
    one, other = PrefixHashes("abcdefgh" * 9 + "x"), PrefixHashes("zz" + "abcdefgh" * 9 + "y")
    assert one.key(0, 8) == other.key(2, 10) != one.key(1, 9)
    assert one.common_extension(0, other, 2) == 72
    frame = documents.withColumn("copy", F.col("text")).withColumn("none", F.lit(None).cast("string"))
    for r in compare_texts(frame, "text", {"copy": "copy", "none": "none"}).collect():
        assert r.near_copy == 1.0 and r.copy_fingerprint == r.fingerprint and r.copy_common_start == r.n_chars
        assert r.near_none == (1.0 if r.n_chars == 0 else 0.0)


def test_languages_and_toxicity_on_held_out_rows(spark):
    rng = random.Random(3)
    sounds = {"aa": ["lo", "mi", "ka", "te"], "bb": ["schr", "ung", "pf", "eit"], "cc": ["ção", "lh", "nho", "ês"]}

    def say(lang, n):  # invented words
        return " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(n))

    rows = []
    for i in range(600):
        lang = ("aa", "bb", "cc")[i % 3]
        toxic = i % 7 == 0
        rows.append((i, say(lang, 30) + (f" nasty{rng.choice('xyz')} awfulness" if toxic else "") + " " + say(lang, 20),
                     lang, int(toxic)))
    rows += [(1000, None, None, 0), (1001, " 12 !", "aa", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = train_language_model(frame.where("doc_id % 4 <> 2"), steps=150)
    named = {r.doc_id: r for r in identify_languages(frame, model).collect()}
    assert all(named[i].lang_pred == lang for i, _, lang, _ in rows[:600])
    assert named[1000].lang_pred == named[1001].lang_pred == "und" and named[1000].score == 0
    mixed = spark.createDataFrame([(1, say("aa", 60) + " " + say("bb", 20))], "doc_id long, text string")
    parts = identify_languages(mixed, model).first()
    assert parts.lang_pred == "aa" and abs(parts.words_by_language["bb"] - 20) <= 3
    learned = frame.where("doc_id % 3 <> 1")
    toxicity = train_toxicity_model(learned, learned.select("doc_id", "toxic"))
    scores = {r.doc_id: r for r in score_toxicity(frame, toxicity).collect()}
    assert sum(scores[i].predicted == t for i, _, _, t in rows if i % 3 == 1) >= 0.97 * sum(i % 3 == 1 for i, *_ in rows)
    nothing = train_toxicity_model(learned, learned.where("toxic = 0").select("doc_id", "toxic"))
    assert all(0 <= r.score <= 1 for r in score_toxicity(frame, nothing).collect())


def test_words_of_other_scripts():
    assert words_of("½ ² ١٢ _ 7") == []
    assert words_of("हिन्दी भाषा 1x2y ภาษาไทย l’été") == ["हिन्दी", "भाषा", "x", "y", "ภาษาไทย", "l", "été"]


def test_documents_that_name_no_language(spark):
    frame = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None)],
                                  "doc_id long, text string, lang string")
    found = identify_languages(frame, train_language_model(frame)).collect()
    assert sorted((r.doc_id, r.lang_pred, r.score, r.words_by_language) for r in found) == [
        (i, "und", 0.0, {}) for i in (1, 2, 3)]
    assert [r.doc_id for r in keep_known_languages(spark, frame, "").collect()] == [1]
