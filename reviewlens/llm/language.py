"""Language identification with error-correcting output codes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
SLICE = 1 << 16
LETTERS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"


def grams(text: str) -> np.ndarray:
    """Buckets of all three-byte runs of the lower-cased words; words begin and end with a space."""
    data = f" {' '.join(LETTERS.findall(text.lower()))} ".encode()
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    return ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def codewords(languages: int, bits: int = 63, seed: int = 3) -> np.ndarray:
    """A row of ``bits`` signs per language: every split of the languages in two, or random ones if there are more."""
    if 2 ** (languages - 1) - 1 <= bits:
        splits = [s for n in range(languages - 1) for s in combinations(range(1, languages), n)]
        return np.array([[1 if row == 0 or row in s else -1 for s in splits] for row in range(languages)]).reshape(languages, -1)
    return np.random.default_rng(seed).choice((-1, 1), (languages, bits))


@dataclass
class LanguageModel:
    """One binary classifier per bit of the languages' codewords."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, text: str) -> tuple[str, float, bool]:
        """The language of the nearest codeword, its score and whether another one is about as near."""
        codes = grams(text)
        if not self.languages or len(codes) < 1:
            return UNDETERMINED, 0.0, True
        margin = sum(self.weights[codes[at : at + SLICE]].sum(axis=0, dtype=np.float64) for at in range(0, len(codes), SLICE))
        margin = margin / np.sqrt(len(codes))
        loss = np.logaddexp(0, -self.codes * margin) @ np.ones(len(margin))
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        order = np.argsort(loss)
        unsure = len(order) > 1 and loss[order[1]] - loss[order[0]] < 1
        return self.languages[order[0]], float(share[order[0]]), bool(unsure)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from all rows of ``docs`` that have a text and a language.

    Each task counts the n-grams of each language, so only tables of a fixed
    size are summed up. A bit's classifier is the log ratio of an n-gram's
    frequency in the languages on either side of its split; every language
    weighs the same, however many documents it has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for own, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = grams(content.as_py())
                table = counts.setdefault(own, np.zeros(BUCKETS, np.int64))
                if len(found) < 4096:
                    np.add.at(table, found, 1)
                else:
                    table += np.bincount(found, minlength=BUCKETS)
        for own, table in counts.items():
            seen = np.flatnonzero(table)
            columns = [pa.array([own]).take(pa.array(np.zeros(len(seen), np.int64))), pa.array(seen), pa.array(table[seen])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "n"])

    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sums = labelled.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    totals: dict[str, np.ndarray] = {}
    for own in pc.unique(sums["lang"]).to_pylist():
        part = sums.filter(pc.equal(sums["lang"], own))
        totals[own] = np.bincount(part["gram"].to_numpy(), part["n"].to_numpy(), BUCKETS)
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.empty((0, 0)), np.empty((BUCKETS, 0), np.float32))
    codes = codewords(len(languages))
    rates = np.array([(totals[x] + 0.05) / (totals[x].sum() + 0.05 * BUCKETS) for x in languages])
    sides = [(codes == sign).astype(float) for sign in (1, -1)]
    one, other = (rates.T @ side / np.maximum(side.sum(axis=0), 1) for side in sides)
    return LanguageModel(languages, codes, np.log(np.maximum(one, 1e-9) / np.maximum(other, 1e-9)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_unsure``.

    A text that is null or has no letter is ``und`` with score 0. Columns of
    these names are replaced.
    """
    added = {"lang_pred": "string", "lang_score": "double", "lang_unsure": "boolean"}
    docs = docs.drop(*added)
    schema = docs.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in added.items())).schema
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py() or "") if has else (UNDETERMINED, 0.0, True)
                     for t, has in zip(batch.column(at), batch.column(batch.num_columns - 1).to_pylist())]
            columns = list(zip(*found)) or [(), (), ()]
            new = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], names=schema.names)

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    plain = [f"c{n}" for n in range(len(docs.columns) + 1)]  # any column may have any name
    return docs.select("*", has_letter).toDF(*plain).mapInArrow(run, schema)
