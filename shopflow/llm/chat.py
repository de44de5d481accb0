"""Format conversations for training and mark the tokens that count for the loss.

A conversation is rendered as one text, which is encoded once.  The tokenizer
tells where each token stands, and a binary search finds the turn that it is
in.  The tokenizer's own special token stands around every text, so that no
token reaches over the border of a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.tokens import tokenizer_json
from shopflow.session import ship_package

BORDER, HEAD, END = "<|endoftext|>", "### ", "</turn>\n"
#: Characters after which a longer conversation goes on in another part.
PART_CHARS = 1_000_000
_CONTROL = re.compile(r"\\|#(?=##)|<(?=\|endoftext\|>|/turn>)")
_ESCAPED = re.compile(r"\\(\\?)")


def escape(text: str) -> str:
    """Break up every control string with a backslash, and double backslashes."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(turns: list[tuple[str, str]], trained: str) -> tuple[str, np.ndarray, np.ndarray]:
    """The text of some turns (role, text), and where the texts of the role ``trained`` start and end."""
    parts, starts, ends, at = [], [], [], 0
    for role, text in turns:
        head, body = f"{BORDER}{HEAD}{escape(role)}: {BORDER}", escape(text)
        if role == trained:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += [head, body, BORDER, END]
        at += len(head) + len(body) + len(BORDER) + len(END)
    return "".join(parts), np.array(starts, np.int64), np.array(ends, np.int64)


def inside(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which tokens (start, end) lie in one of the sorted spans."""
    if not len(starts):
        return np.zeros(len(offsets), bool)
    span = np.searchsorted(starts, offsets[:, 0], "right") - 1
    return (span >= 0) & (offsets[:, 1] <= ends[span])


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a formatted text."""
    pieces = formatted.split(BORDER)
    return [(unescape(head[len(HEAD):-2]), unescape(body)) for head, body in zip(pieces[1::3], pieces[2::3])]


def format_conversations(conversations: DataFrame, tokenizer: str, trained: str = "assistant") -> DataFrame:
    """Render and encode whole conversations, with a loss mask over the texts of the role ``trained``.

    Takes conv_id, turn, role and text; other columns are ignored.  Turns go by
    ``turn``, NULL first, equal ones by role and text; repeated rows are turns
    of their own.  A NULL role or text is empty, rows without a conv_id are one
    conversation.  ``tokenizer`` is the path of a byte-level BPE file of the
    ``tokenizers`` library that has <|endoftext|>.

    Returns conv_id, part, formatted, input_ids and loss_mask.  Conversations of
    over PART_CHARS characters go on in further parts, cut between turns, so a
    very long one needs no more memory; the parts of a conversation follow each
    other in one partition.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer_json(tokenizer))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        encode = Tokenizer.from_str(shared.value).encode
        rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("conv_id", "role", "text"))))
        made: list[tuple] = []

        def batch() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*made), (pa.int64(), pa.int32(), pa.string(), pa.list_(pa.int32()),
                                                             pa.list_(pa.bool_())))],
                names=["conv_id", "part", "formatted", "input_ids", "loss_mask"])
            made.clear()
            return out

        held = 0
        for conv_id, group in groupby(rows, key=lambda r: r[0]):
            part, turns, size = 0, [], 0
            for _, role, text in group:
                role, text = role or "", text or ""
                if turns and size + len(text) > PART_CHARS:
                    made.append((conv_id, part, *_encoded(turns, trained, encode)))
                    yield batch()
                    part, turns, size, held = part + 1, [], 0, 0
                turns.append((role, text))
                size += len(text)
            made.append((conv_id, part, *_encoded(turns, trained, encode)))
            held += size
            if held > PART_CHARS:
                yield batch()
                held = 0
        if made:
            yield batch()

    return (conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
            .mapInArrow(build, "conv_id long, part int, formatted string, input_ids array<int>, loss_mask array<boolean>"))


def _encoded(turns: list[tuple[str, str]], trained: str, encode) -> tuple[str, list[int], np.ndarray]:
    text, starts, ends = render(turns, trained)
    tokens = encode(text, add_special_tokens=False)
    return text, tokens.ids, inside(np.array(tokens.offsets, np.int64).reshape(-1, 2), starts, ends)


def summarize_formatted(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Read formatted conversations back and digest what they hold.

    Takes the rows of ``format_conversations`` as they come.  Returns conv_id,
    n_turns, turns_sha256 (role, line feed, text, line feed of each turn),
    loss_chars and loss_sha256 (all text under the loss mask, decoded from its
    tokens and unescaped) and formatted_chars, one row per conversation.
    """
    spark = formatted.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json(tokenizer))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        decode = Tokenizer.from_str(shared.value).decode
        columns = ("conv_id", "formatted", "input_ids", "loss_mask")
        rows = (row for b in batches for row in zip(*(b.column(c) for c in columns)))
        for conv_id, parts in groupby(rows, key=lambda r: r[0].as_py()):
            turns_hash, loss_hash, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, text, ids, mask in parts:
                text = text.as_py()
                chars += len(text)
                for role, body in read_turns(text):
                    n_turns += 1
                    turns_hash.update(f"{role}\n{body}\n".encode())
                ids = ids.values.to_numpy()
                edges = np.flatnonzero(np.diff(np.array(mask.as_py(), np.int8), prepend=0, append=0))
                for start, end in edges.reshape(-1, 2):
                    learned = unescape(decode(ids[start:end].tolist()))
                    loss_chars += len(learned)
                    loss_hash.update(learned.encode())
            yield pa.RecordBatch.from_pylist([{
                "conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns_hash.hexdigest(),
                "loss_chars": loss_chars, "loss_sha256": loss_hash.hexdigest(), "formatted_chars": chars}],
                schema=pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                  ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                                  ("formatted_chars", pa.int64())]))

    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")
