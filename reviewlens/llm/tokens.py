"""Count the tokens of texts under a SentencePiece BPE model, by merging all words of a batch at once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in the vocabulary
STRETCH = 1 << 21  # characters of text that are cut into words at a time
KNOWN_WORDS = 1 << 19
NEVER = np.iinfo(np.int32).max


class Merges:
    """A vocabulary as arrays: which two neighbouring symbols merge, into which piece, and how early.

    A symbol is a piece, or a character that only occurs inside pieces. All
    other characters share the last number, which merges with nothing.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size, is_byte = self.model.vocab_size(), self.model.is_byte
        if not any(map(is_byte, range(size))):
            raise ValueError("the model does not spell unknown characters in bytes")
        special = (self.model.is_unknown, self.model.is_control, is_byte)
        scores = {self.model.id_to_piece(i): self.model.get_score(i) for i in range(size) if not any(test(i) for test in special)}
        number = {piece: n for n, piece in enumerate(scores)}
        for letter in sorted(set("".join(scores)) - scores.keys()):
            number[letter] = len(number)
        self.unknown = len(number)
        order = np.unique(-np.array(list(scores.values())), return_inverse=True)[1].tolist()

        splits = [
            (number[piece[:cut]], number[piece[cut:]], n)
            for n, piece in enumerate(scores) for cut in range(1, len(piece)) if piece[:cut] in number and piece[cut:] in number
        ]
        left, right, made = (np.array(column) for column in zip(*splits))
        keys = left * (self.unknown + 1) + right
        by_key = np.argsort(keys)
        self.keys, self.made = keys[by_key], made[by_key].astype(np.int32)
        self.rank = np.array(order, np.int32)
        # A piece is hasty if it can grow at once into one that comes no later than itself.
        self.hasty = np.zeros(self.unknown + 1, bool)
        for part in (left, right):
            early = np.isin(part, made) & (self.rank[made] <= self.rank[np.minimum(part, len(order) - 1)])
            self.hasty[part[early]] = True
        self.reach = 2 * max(map(len, scores))

        self.letters = np.full(0x110000, self.unknown, np.int32)
        self.weights = np.repeat(np.array([1, 2, 3, 4], np.int32), [0x80, 0x780, 0xF800, 0x100000])  # UTF-8 bytes
        for letter, n in number.items():
            if len(letter) == 1:
                self.letters[ord(letter)] = n
                if letter in scores:
                    self.weights[ord(letter)] = 1
        # Pieces of spaces only that all rank alike are taken from the left, so the head of a long run does not depend on its end.
        runs = {piece: score for piece, score in scores.items() if not piece.strip(SPACE)}
        longest = max(map(len, runs), default=0)
        taken = self.model.encode(" " * 4 * longest, out_type=str) if len(set(runs.values())) == 1 else []
        head = f"{SPACE}{{{len(taken[0])}}}(?={SPACE}{{{2 * longest}}})|" if taken else ""
        self.words = re.compile(f"{head}{SPACE}*[^{SPACE}]+|{SPACE}+")

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each two symbols, the piece they make and its rank (``NEVER`` if they make none)."""
        keys = left.astype(np.int64) * (self.unknown + 1) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        made = self.made[at]
        return made, np.where(self.keys[at] == keys, self.rank[made], NEVER)

    def count(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word.

        All words lie one after another in one array of symbols. In each step,
        every word merges its earliest pair wherever it stands, and words
        without a pair are done. Where a piece is hasty, only places far from
        the one before are merged in the same step, as what follows from one
        merge may take away the next.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        symbols, weights, word = self.letters[letters], self.weights[letters], np.repeat(np.arange(len(words)), sizes)
        counts = np.zeros(len(words), np.int64)
        made, rank = self.pairs(symbols[:-1], symbols[1:])
        made, rank = np.append(made, 0), np.append(rank, NEVER)
        rank[np.flatnonzero(word[1:] != word[:-1])] = NEVER
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(word)])
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NEVER
            if done.any():
                counts[word[starts[done]]] = np.add.reduceat(weights, starts)[done]
                left = np.repeat(~done, lengths)
                symbols, weights, word, made, rank = (a[left] for a in (symbols, weights, word, made, rank))
                lowest, lengths = lowest[~done], lengths[~done]
            at = np.flatnonzero(rank == np.repeat(lowest, lengths))
            if not len(at):
                continue
            at = self.apart(at, word[at], made[at])
            symbols[at], weights[at] = made[at], 1
            rank[at] = rank[at + 1]
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            symbols, weights, word, made, rank = (a[left] for a in (symbols, weights, word, made, rank))
            at = at - np.arange(len(at))
            for pair in (at[at > 0] - 1, at[at < len(symbols) - 1]):
                pair = pair[word[pair] == word[pair + 1]]
                made[pair], rank[pair] = self.pairs(symbols[pair], symbols[pair + 1])
            ends = at[(at == len(symbols) - 1)]
            rank[ends] = NEVER
        return counts

    def apart(self, at: np.ndarray, word: np.ndarray, made: np.ndarray) -> np.ndarray:
        """Those places of equal rank that can be merged in one step."""
        new = np.r_[True, (np.diff(at) > 1) | (word[1:] != word[:-1])]
        run = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
        take = (np.arange(len(at)) - run) % 2 == 0
        far = np.r_[True, (np.diff(at) > self.reach) | (word[1:] != word[:-1])]
        return at[take & (far | ~self.hasty[made])]


def stretches(text: str) -> Iterator[str]:
    """``text`` in parts of bounded length, cut only where a word begins."""
    begin = re.compile(f"(?<=[^{SPACE}]){SPACE}")
    start = 0
    while len(text) - start > STRETCH and (cut := begin.search(text, start + STRETCH)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def count_tokens(rows: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Adds ``n_tokens``, the tokens of each whole text under a SentencePiece BPE model, to the rows.

    The counts are those of the ``sentencepiece`` library without begin and end
    tokens. A null or empty text has none. Names of special tokens inside texts
    are ordinary text. Characters that the vocabulary lacks count one token per
    byte. All columns are returned; one that is called n_tokens is replaced.
    """
    others = [name for name in rows.columns if name.lower() != "n_tokens"]
    place = others.index(text)
    # Plain names on the way through Python, where a dot in a name would not do.
    columns = [F.col(f"`{name}`").alias(f"c{n}") for n, name in enumerate(others)]
    numbered = rows.select(*columns, F.lit(0).cast("long").alias("n_tokens"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, known = Merges(model), {}
        for batch in batches:
            counts = np.zeros(batch.num_rows, np.int64)
            parts = ((n, part) for n, value in enumerate(batch.column(place)) for part in stretches(merges.model.normalize(value.as_py() or "")))
            while group := list(take(parts, STRETCH)):
                words = [merges.words.findall(part) for _, part in group]
                new = list(set().union(*words) - known.keys())
                known.update(zip(new, merges.count(new).tolist()))
                for (n, _), own in zip(group, words):
                    counts[n] += sum(map(known.__getitem__, own))
                if len(known) > KNOWN_WORDS:
                    known.clear()
            yield batch.set_column(batch.num_columns - 1, "n_tokens", pa.array(counts))

    return numbered.mapInArrow(run, numbered.schema).toDF(*others, "n_tokens")


def take(parts: Iterator[tuple[int, str]], characters: int) -> Iterator[tuple[int, str]]:
    """The next parts, until they hold so many characters together."""
    held = 0
    for part in parts:
        yield part
        held += len(part[1])
        if held >= characters:
            return


def model_file(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The bytes of a model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
