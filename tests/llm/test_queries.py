"""The ready-made corpus jobs and the pipeline over small whole tables, against plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from test_duplicates import plain_fingerprint, smallest_reachable

import corpus_pipeline
from reviewlens.llm import language, licenses, queries, simhash, substrings

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels")
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
JOBS = (
    queries.license_statements, queries.archived_pages, queries.document_languages, queries.near_duplicate_vectors, queries.document_shards,
    queries.document_toxicity, queries.packed_documents, queries.near_duplicate_documents, queries.documents_without_repeats, queries.benchmark_leaks,
    queries.token_counts, queries.whitened_vectors, corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def texts(spark, small):
    return {row["doc_id"]: row["text"] or "" for row in spark.read.parquet(f"{small}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def empty(spark, small, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_license_phrases(spark, small, texts):
    for row in queries.license_statements(spark, small).collect():
        text = "".join(c.lower() if c.isascii() else c for c in texts[row["doc_id"]])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        found = [(n, label) for phrase, label in PHRASES.items() for n in range(len(words)) if words[n : n + len(phrase.split())] == phrase.split()]
        places = [n for n, _ in found]
        want = (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found})))
        assert tuple(row)[1:6] == want and set(want[4].split(",")) - {""} <= set(row["labels"].split(","))


def test_languages(spark, small, texts):
    truth = {row["doc_id"]: row["lang"] for row in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = queries.document_languages(spark, small).collect()
    assert {row["doc_id"]: row["held_out"] for row in rows} == {n: zlib.crc32(str(n).encode()) % 5 == 0 for n in texts}
    tested = [row for row in rows if row["held_out"] and truth[row["doc_id"]] and row["lang_pred"] != "und"]
    assert np.mean([row["lang_pred"] == truth[row["doc_id"]] for row in tested]) > 0.9


def test_near_duplicate_vectors(spark, small):
    rows = spark.read.parquet(f"{small}/embeddings.parquet").collect()
    unit = np.array([row["embedding"] for row in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([row["label"] for row in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    root = smallest_reachable(len(rows), lambda i, j: near[i, j])
    first = defaultdict(list)
    for n, r in enumerate(root):
        first[r].append(rows[n]["vec_id"])
    want = {(row["vec_id"], int(near[n].sum()), min(first[root[n]])) for n, row in enumerate(rows)}
    assert {tuple(row)[:3] for row in queries.near_duplicate_vectors(spark, small).collect()} == want


def test_near_duplicate_documents(spark, small, texts):
    ids, prints = list(texts), [plain_fingerprint(text) for text in texts.values()]
    root = smallest_reachable(len(ids), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    first = {r: min(ids[n] for n in range(len(ids)) if root[n] == r) for r in set(root)}
    want = {(ids[n], f"{prints[n]:016x}", first[root[n]]) for n in range(len(ids))}
    assert {tuple(row) for row in queries.near_duplicate_documents(spark, small).collect()} == want


def test_documents_without_repeats(spark, small, texts):
    words = {n: re.findall(r"[^\x20\x09-\x0D]+", text) for n, text in texts.items()}
    windows = Counter(tuple(own[i : i + 35]) for own in words.values() for i in range(len(own) - 34))
    want = set()
    for n, own in words.items():
        gone = {i + k for i in range(len(own) - 34) if windows[tuple(own[i : i + 35])] > 1 for k in range(35)}
        kept = " ".join(word for i, word in enumerate(own) if i not in gone)
        want.add((n, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert {tuple(row) for row in queries.documents_without_repeats(spark, small).collect()} == want


def test_shards(spark, small, texts):
    rows = queries.document_shards(spark, small).collect()
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in rows} == {(n, len(t.encode()) + 8, zlib.crc32(t.encode())) for n, t in texts.items()}
    counts = Counter(row["shard"] for row in rows)
    assert set(counts) == set(range(24)) and max(counts.values()) - min(counts.values()) <= 1


def test_toxicity(spark, small, texts):
    rows = queries.document_toxicity(spark, small).collect()
    assert len(rows) == len(texts) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)


def test_pipeline(spark, small, texts):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, small)
        assert left.columns == docs.columns and 0 < left.count() <= docs.count()
        docs = left
    packed = corpus_pipeline.run(spark, small).select("doc_id").distinct().collect()
    assert {row["doc_id"] for row in packed} == {row["doc_id"] for row in docs.collect()}


def test_columns_of_any_name(documents):
    """Columns that are called like those the operators add for themselves come back unchanged."""
    names = ["_has_letter", "clean", "_clean", "words", "present", "row_key", "_row_key", "key", "runs", "rest", "a.b"]
    rows = documents.select("doc_id", "text", *(documents["doc_id"].alias(name) for name in names))
    model = language.fit(documents)
    for out in (language.identify(rows, model), licenses.scan(rows), simhash.without_near_duplicates(rows), substrings.remove_repeated(rows)):
        assert set(rows.columns) <= set(out.columns)
        assert all(len(set(row)) == 1 for row in out.select("doc_id", *(f"`{name}`" for name in names)).collect())
