"""Exact token ids and token counts of whole texts, looked up piece by piece.

A byte-pair tokenizer never joins what its split pattern parts, so each
distinct piece is encoded once per worker and then looked up.  Latin-1 texts
are cut by that pattern, others at white space only, as what counts as a letter
elsewhere depends on the Unicode version.  Texts that hold a special token's
string are encoded whole, as it changes how the white space before it is cut.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import ship_package

#: Pieces that a worker remembers at most (some 100 bytes each).
REMEMBERED = 400_000
#: A word with the space before it, or white space: as Python's classes, but U+001C to U+001F count as word characters.
_PIECES = re.compile(r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")
_WORDS = re.compile(r"[\S\x1c-\x1f]+")
#: Letters, digits and white space of Latin-1.
_L, _N, _S = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
_LATIN_PIECES = re.compile(f" ?[{_L}]+|'(?:s|t|re|ve|m|ll|d)| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
_LATIN_WORDS = re.compile(f"[{_L}]+|'(?:s|t|re|ve|m|ll|d)|[{_N}]|[^{_S}{_L}{_N}]+")

#: Byte-level vocabularies write bytes that are no visible character as U+0100 and on, in order.
_HIDDEN = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b)]
_AS_BYTES = {b: 0x100 + n for n, b in enumerate(_HIDDEN)}


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def kept_pieces(text: str) -> list[str]:
    """Pieces for a tokenizer that keeps white space."""
    return (_LATIN_PIECES if _is_latin(text) else _PIECES).findall(text)


def word_pieces(text: str) -> list[str]:
    """Pieces for a tokenizer that drops white space and case."""
    return _LATIN_WORDS.findall(text.lower()) if _is_latin(text) else _WORDS.findall(text)


def tokenizer_json(path: str) -> str:
    """The tokenizer file at ``path``; a bare file name is looked up in the folder TOKENIZER_DIR."""
    if os.sep not in path:
        path = os.path.join(os.environ["TOKENIZER_DIR"], path)
    with open(path, encoding="utf-8") as f:
        return f.read()


class PieceIds(dict):
    """Token ids (little-endian unsigned 32-bit) by piece, encoded when first asked for."""

    def __init__(self, tokenizer: str, spaces: bool):
        """``spaces``: whether the tokenizer keeps white space."""
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.special = re.compile("|".join(re.escape(t.content) for t in
                                           self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
        self.model = self.tokenizer.model
        self.pieces = kept_pieces if spaces else word_pieces
        #: Whether capitals are symbols of their own; a tokenizer that drops white space drops case too.
        self.cased = spaces

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha() and _is_latin(piece) and (self.cased or piece == piece.lower()):
            # Such a piece is one input of the model; its bytes stand for themselves there.
            ids = array("I", [t.id for t in self.model.tokenize(piece.encode().decode("latin-1").translate(_AS_BYTES))]
                        ).tobytes()
        else:
            ids = self.encode(piece)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(piece) < 100:
            self[piece] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of a whole text."""
        if "<|" in text and self.special.search(text):
            return self.encode(text)
        return b"".join(map(self.__getitem__, self.pieces(text)))


class PieceLengths(dict):
    """Token counts by piece: a shared table of frequent pieces before this worker's own memory."""

    def __init__(self, tokenizer: str, frequent: dict[str, int]):
        super().__init__()
        self.rare = PieceIds(tokenizer, spaces=True)
        self.frequent = frequent
        self.update(frequent)

    def __missing__(self, piece: str) -> int:
        n = len(self.rare.encode(piece)) // 4
        if len(self) >= REMEMBERED:
            self.clear()
            self.update(self.frequent)
        if len(piece) < 100:
            self[piece] = n
        return n

    def count(self, text: str) -> int:
        if "<|" in text and self.rare.special.search(text):
            return len(self.rare.encode(text)) // 4
        return sum(map(self.__getitem__, self.rare.pieces(text)))


_ready: dict = {}


def in_worker(kind: type, *shared: Broadcast, **options):
    """The worker's lookup, kept between the tasks that it runs."""
    key = (kind, *(b._path if hasattr(b, "_path") else id(b) for b in shared))
    if key not in _ready:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ready.clear()
        _ready[key] = kind(*(b.value for b in shared), **options)
    return _ready[key]


def frequent_pieces(documents: DataFrame, tokenizer: str, size: int, sample: int) -> dict[str, int]:
    """Token counts of about the most frequent pieces, judged by a sample of ``sample`` documents.

    Which pieces are in the table changes only how fast counting is.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Counter()
        for batch in batches:
            for text in batch.column("text"):
                pieces.update(kept_pieces(text.as_py() or ""))
        top = [p for p in pieces.most_common(size) if len(p[0]) < 100]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.string()),
                                          pa.array([n for _, n in top], pa.int64())], names=["piece", "n"])

    share = min(1.0, sample / max(1, documents.count()))
    top = (documents.select("text").sample(share, seed=1).mapInArrow(count, "piece string, n long")
           .groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(size).collect())
    lengths = PieceIds(tokenizer, spaces=True)
    return {row.piece: len(lengths.encode(row.piece)) // 4 for row in top}


def count_tokens(documents: DataFrame, tokenizer: str, table_size: int = 50_000,
                 table_sample: int = 2_000) -> DataFrame:
    """Count the tokens of every whole text without shuffling text or pieces.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers``
    library.  Counts are what the library gives for the whole text without
    added special tokens: the string of a special token inside a text is that
    one token.  Every worker gets a table of at most ``table_size`` frequent
    pieces, estimated from about ``table_sample`` documents, and encodes and
    remembers what the table lacks.

    Returns doc_id, n_bytes (UTF-8) and n_tokens, one row per row of
    ``documents``.  A NULL text counts as empty.
    """
    spark = documents.sparkSession
    ship_package(spark)
    model = tokenizer_json(tokenizer)
    shared = spark.sparkContext.broadcast(model)
    table = spark.sparkContext.broadcast(frequent_pieces(documents, model, table_size, table_sample))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = in_worker(PieceLengths, shared, table)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"),
                 pa.array([lengths.count(text.as_py() or "") for text in batch.column("text")], pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    ids = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                            "text").mapInArrow(count, f"doc_id {ids}, n_bytes long, n_tokens long")


def token_ids(spark: SparkSession, tokenizer: str):
    """A function for tasks that gives the lookup of ids for a tokenizer that drops white space."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer_json(tokenizer))
    return lambda: in_worker(PieceIds, shared, spaces=False)
