"""Pack tokenized documents into training sequences of several lengths."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

TIERS = (2048, 1024, 512, 256)
STEP_TOKENS = 64 * 2048
HELD_TOKENS = 1 << 17  # tokens of short pieces that a task holds to choose from
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}")
END_OF_TEXT = 1
WORD_PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary: visible ones for themselves, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(0x100 + n): byte for n, byte in enumerate(hidden)}


def encoding(tokenizer: bytes) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from a ``tokenizers`` JSON file, with its added tokens."""
    stated, letters = json.loads(tokenizer), byte_letters()
    added = {token["content"]: token["id"] for token in stated["added_tokens"]}
    merges = {bytes(letters[c] for c in token): rank for token, rank in stated["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding("corpus", pat_str=WORD_PIECES, mergeable_ranks=merges, special_tokens=added)


def parts(text: str) -> Iterator[str]:
    """``text`` in parts that give the same tokens as the whole.

    A run of white space before a word is split before its last character
    anyway. Doing so in advance spares the tokenizer's pattern very long runs,
    which it cannot match.
    """
    start = 0
    for run in LONG_SPACE.finditer(text):
        if run.end() < len(text):
            yield text[start : run.end() - 1]
            start = run.end() - 1
    yield text[start:]


class Packer:
    """Packs pieces (length, document, start) into windows.

    A piece goes to the shortest tier that holds it. The rest of its window is
    filled with the longest pieces that fit, which come from shorter tiers, and
    at last with the head of a piece cut to size, so windows are full.
    """

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = sorted(tiers)
        self.pieces: dict[int, list[tuple[int, int]]] = {}  # by length
        self.lengths = 0  # bit n is set while there are pieces of length n
        self.tokens = 0

    def add(self, length: int, doc: int, start: int) -> None:
        self.pieces.setdefault(length, []).append((doc, start))
        self.lengths |= 1 << length
        self.tokens += length

    def take(self, most: int) -> tuple[int, int, int]:
        """The longest piece of up to ``most`` tokens, or else the shortest one."""
        fitting = self.lengths & ((2 << most) - 1)
        length = fitting.bit_length() - 1 if fitting else (self.lengths & -self.lengths).bit_length() - 1
        found = self.pieces[length]
        doc, start = found.pop()
        if not found:
            self.lengths ^= 1 << length
        self.tokens -= length
        return length, doc, start

    def window(self) -> tuple[int, list[tuple[int, int, int]]]:
        """The next window: its tier and its pieces. Only the last windows of a packer can be short."""
        longest = self.lengths.bit_length() - 1
        tier = next(t for t in self.tiers if t >= longest)
        while tier > self.tokens and tier > self.tiers[0]:
            tier = self.tiers[self.tiers.index(tier) - 1]
        taken, room = [], tier
        while room and self.tokens:
            length, doc, start = self.take(room)
            if length > room:
                self.add(length - room, doc, start + room)
                length = room
            taken.append((length, doc, start))
            room -= length
        return tier, taken


def pack(docs: DataFrame, tokenizer: bytes, doc_id: str = "doc_id", text: str = "text", tiers: tuple[int, ...] = TIERS,
         step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Cut all documents into pieces and lay these out in sequences; one row per piece.

    A document is its tokens and the end mark 1 (a null or empty text: the mark
    alone). Where a text has the name of an added token of the tokenizer, such
    as ``<|endoftext|>``, it becomes that token. Columns: the ID,
    ``start`` and ``length`` of the piece in its document, ``doc_tokens`` of the
    whole document, ``tokens`` (little-endian unsigned 32-bit IDs),
    ``sequence_id``, ``offset`` there, ``tier`` (the sequence's length) and
    ``step_group``.

    Long documents fill whole windows of the longest tier, and their rests are
    packed with the short documents. All sequences are full but the last one of
    each task, which is the only one that needs padding. A step group holds
    sequences of one tier, ``step_tokens`` tokens in all; only the last group of
    each task and tier can be smaller. Repeated rows are packed each on its own,
    a table without rows gives none, and other columns are not read. A task
    holds a bounded number of tokens beside the document it reads.
    """
    kinds = {"start": "long", "length": "long", "doc_tokens": "long", "tokens": "binary", "sequence_id": "long", "offset": "long",
             "tier": "int", "step_group": "long"}
    schema = docs.select(doc_id, *(F.lit(None).cast(kind).alias(name) for name, kind in kinds.items())).schema
    fields, longest = list(to_arrow_schema(schema)), max(tiers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(encoding(tokenizer).encode, allowed_special="all")
        packer, made, held = Packer(tiers), dict.fromkeys(tiers, 0), {}
        base = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def emit(tier: int, taken: list[tuple[int, int, int]]) -> None:
            made[tier] += 1
            group = base + ((made[tier] - 1) // max(1, step_tokens // tier) * len(tiers)) + tiers.index(tier)
            at, sequence = 0, base + sum(made.values()) - 1
            for length, doc, start in taken:
                own, size, first, ids = held[doc]
                rows.append((own, start, length, size, ids[4 * (start - first) : 4 * (start - first + length)], sequence, at, tier, group))
                at += length
                if start + length == size:
                    del held[doc]

        def packed() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(schema)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], names=schema.names)

        number = 0
        for batch in batches:
            for own, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = array("I", chain.from_iterable(map(encode, parts(content.as_py() or ""))))
                ids.append(END_OF_TEXT)
                size, data = len(ids), ids.tobytes()
                whole = size - size % longest
                held[number] = own, size, 0, data
                for start in range(0, whole, longest):
                    emit(longest, [(longest, number, start)])
                    if len(rows) >= 4096:
                        yield packed()
                if whole < size:
                    held[number] = own, size, whole, data[4 * whole :]
                    packer.add(size - whole, number, whole)
                number += 1
                while packer.tokens > HELD_TOKENS:
                    emit(*packer.window())
                if len(rows) >= 4096:
                    yield packed()
        while packer.tokens:
            emit(*packer.window())
        yield packed()

    return docs.select(doc_id, text).mapInArrow(run, schema)


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> bytes:
    """The bytes of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
