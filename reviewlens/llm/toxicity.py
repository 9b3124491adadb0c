"""Toxicity scores from the nearest labelled examples."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.substrings import window_hashes, word_hashes

WORDS = re.compile(r"[^\W\d_]+")
STEM = 4
BLOCK = 64
NEIGHBOURS = 15


def terms(text: str | None) -> Counter:
    """Counts of the lower-cased words and, marked by a hyphen, of the starts of longer ones."""
    words = WORDS.findall((text or "").lower())
    counts = Counter(words)
    counts.update([word[:STEM] + "-" for word in words if len(word) > STEM])
    return counts


class BlockMaxIndex:
    """Exact top-k search by cosine over sparse unit vectors.

    Postings of each term are kept with the largest weight in every block of
    vectors. The sum of these bounds what a block can score, so blocks are
    visited from the best bound on, until none can reach the k-th best score.
    """

    def __init__(self, vectors: list[dict[str, float]]):
        self.size = len(vectors)
        self.blocks = -(-self.size // BLOCK)
        lists: dict[str, list[tuple[int, float]]] = {}
        for n, vector in enumerate(vectors):
            for term, weight in vector.items():
                lists.setdefault(term, []).append((n, weight))
        self.postings = {}
        for term, entries in lists.items():
            at, weights = np.array([n for n, _ in entries]), np.array([w for _, w in entries])
            most = np.zeros(self.blocks)
            np.maximum.at(most, at // BLOCK, weights)
            self.postings[term] = at, weights, most, np.searchsorted(at, np.arange(self.blocks + 1) * BLOCK)

    def nearest(self, query: dict[str, float], k: int) -> list[tuple[float, int]]:
        """Up to ``k`` (cosine, number) with a cosine over zero, best first; of equal ones, those found first stay."""
        lists = [(weight, self.postings[term]) for term, weight in query.items() if term in self.postings]
        if not lists:
            return []
        bounds = sum(weight * most for weight, (_, _, most, _) in lists)
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(best) == k and bounds[block] <= 1e-12 - best[-1][0]:
                break
            scores = np.zeros(BLOCK)
            for weight, (at, weights, _, ends) in lists:
                here = slice(ends[block], ends[block + 1])
                scores[at[here] - block * BLOCK] += weight * weights[here]
            found = np.flatnonzero(scores).tolist()
            best = sorted(best + [(-float(scores[n]), block * BLOCK + n) for n in found])[:k]
        return [(-score, n) for score, n in best]


@dataclass
class ToxicityModel:
    """Labelled examples as TF-IDF vectors, with the share of all labelled texts that each stands for."""

    idf: dict[str, float]
    index: BlockMaxIndex
    ids: list
    labels: np.ndarray
    shares: np.ndarray
    base: float

    def told(self, text: str | None) -> frozenset:
        """The telling terms of a text with their counts."""
        found = terms(text)
        return frozenset((term, found[term]) for term in found.keys() & self.idf.keys())

    def score(self, told: frozenset) -> tuple[float, list[dict]]:
        """The chance that a text with these terms is toxic and the examples that speak for it."""
        near = self.index.nearest(weighted(dict(told), self.idf), NEIGHBOURS)
        votes = np.array([self.shares[n] / (1.05 - cosine) for cosine, n in near])
        toxic = sum(vote for vote, (_, n) in zip(votes, near) if self.labels[n])
        score = float((toxic + self.base) / (votes.sum() + 1))
        return score, [{"example": self.ids[n], "cosine": cosine, "toxic": bool(self.labels[n])} for cosine, n in near[:3]]


def without_copies(rows: list) -> list:
    """The rows without copies and most near copies of earlier ones, which would make chance words look telling.

    Such texts share the smallest or the largest hash of five words in a row.
    """
    seen, kept = set(), []
    for row in rows:
        words = word_hashes((row["text"] or "").encode())
        runs = window_hashes(words, min(5, len(words))) if len(words) else words
        ends = {int(runs.min()), int(runs.max())} if len(runs) else {0}
        if not ends & seen:
            kept.append(row)
        seen |= ends
    return kept


def weighted(found: dict[str, int], idf: dict[str, float]) -> dict[str, float]:
    """The unit TF-IDF vector over the terms of ``idf``."""
    vector = {term: (1 + np.log(found[term])) * idf[term] for term in sorted(found.keys() & idf.keys())}
    length = sum(w * w for w in vector.values()) ** 0.5
    return {term: float(w / length) for term, w in vector.items()}


def telling(examples: list[tuple[Counter, int]], least: float) -> set[str]:
    """Terms whose share of texts differs between the classes by at least ``least`` standard errors."""
    sizes = Counter(label for _, label in examples)
    seen = {label: Counter(t for found, own in examples if own == label for t in found) for label in (0, 1)}
    chosen = set()
    for term in seen[0].keys() | seen[1].keys():
        one, none = ((seen[label][term] + 0.5) / (sizes[label] + 1) for label in (1, 0))
        error = (one * (1 - one) / (sizes[1] + 1) + none * (1 - none) / (sizes[0] + 1)) ** 0.5
        if abs(one - none) >= least * error:
            chosen.add(term)
    return chosen


def fit(docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
        examples: int = 2000, least: float = 4.0) -> ToxicityModel:
    """Index about ``examples`` labelled texts of each class (fewer if there are fewer).

    ``labelled`` holds IDs and labels (0 or 1) to learn from; of repeated IDs
    the highest label counts. The sample is chosen by the hash of the ID. Only
    terms that tell the classes apart are used, and their document frequencies
    are counted over all of ``docs``.
    """
    labels = labelled.select(F.col(doc_id).alias("id"), F.col(toxic).alias("toxic")).where("id is not null and toxic in (0, 1)")
    labels = labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    sizes = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    rate = F.when(F.col("toxic") == 1, examples / max(sizes.get(1, 0), 1)).otherwise(examples / max(sizes.get(0, 0), 1))
    sample = F.broadcast(labels.where(part < rate))  # at most about twice `examples` rows
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    found = sorted(texts.join(sample, "id").collect(), key=lambda row: row["id"])
    rows = [(row["id"], terms(row["text"]), row["toxic"]) for row in without_copies(found)]
    vocabulary = sorted(telling([(found, label) for _, found, label in rows], least))
    total, frequency = document_frequencies(texts, vocabulary)
    idf = {term: float(np.log((1 + total) / (1 + n)) + 1) for term, n in zip(vocabulary, frequency.tolist())}
    chosen = np.array([label for _, _, label in rows], np.int64)
    drawn = np.bincount(chosen, minlength=2)
    shares = np.array([sizes.get(label, 0) / drawn[label] for label in chosen]) / max(sum(sizes.values()) / max(len(rows), 1), 1e-9)
    vectors = [weighted(found, idf) for _, found, _ in rows]
    silent = np.array([not vector for vector in vectors], bool)
    base = float(shares[silent & (chosen == 1)].sum() / shares[silent].sum()) if silent.any() else 0.0
    return ToxicityModel(idf, BlockMaxIndex(vectors), [i for i, _, _ in rows], chosen, shares, base)


def document_frequencies(texts: DataFrame, vocabulary: list[str]) -> tuple[int, np.ndarray]:
    """The number of rows, and of those that have each term. Each task sends one count per term to be summed up."""
    order = {term: n for n, term in enumerate(vocabulary)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(order) + 1, np.int64)
        for batch in batches:
            counts[-1] += batch.num_rows
            for content in batch.column(0).to_pylist():
                for term in terms(content).keys() & order.keys():
                    counts[order[term]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], names=["term", "n"])

    frequency = np.zeros(len(order) + 1, np.int64)
    for row in texts.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        frequency[row["term"]] = row["n"]
    return int(frequency[-1]), frequency[:-1]


def score(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its ID, ``toxicity`` (0 to 1) and ``evidence``, the nearest examples with cosine and label.

    The whole text is searched. Votes weigh more the nearer an example is. A
    text without any telling term (also a null or empty one) gets the share of
    toxic texts among examples of that kind.
    """
    shape = f"array<struct<example:{dict(docs.dtypes)[doc_id]},cosine:double,toxic:boolean>>"
    schema = docs.select(doc_id, F.lit(0.0).alias("toxicity"), F.lit(None).cast(shape).alias("evidence")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None
        score_of = lru_cache(100_000)(model.score)  # many texts have the same few terms
        for batch in batches:
            own = batch.schema.field(0).type
            kind = kind or pa.list_(pa.struct([("example", own), ("cosine", pa.float64()), ("toxic", pa.bool_())]))
            found = [score_of(model.told(content.as_py())) for content in batch.column(1)]
            columns = [batch.column(0), pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], kind)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(doc_id, text).mapInArrow(run, schema)
