"""Near-duplicate texts and vectors, and repeated passages, against brute force."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import xxhash

from reviewlens.llm import simhash, substrings, vectors
from reviewlens.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def smallest_reachable(size, linked):
    root = list(range(size))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(size):
        for j in range(i):
            if linked(i, j):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(size)]


def plain_fingerprint(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_components_of_a_long_chain(spark):
    order = np.random.default_rng(1).permutation(300).tolist()
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {row["component"] for row in connected_components(links).collect()} == {0}


def test_near_duplicate_texts(documents):
    rows = documents.collect()
    prints = [plain_fingerprint(row["text"]) for row in rows]
    root = smallest_reachable(len(rows), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    ids = {r: min((rows[i]["doc_id"] for i in range(len(rows)) if root[i] == r and rows[i]["doc_id"] is not None), default=None) for r in root}
    want = Counter((row["doc_id"], f"{p:016x}", ids[r]) for row, p, r in zip(rows, prints, root))
    got = simhash.near_duplicates(documents).select("doc_id", "fingerprint", "component_id")
    assert Counter(map(tuple, got.collect())) == want
    kept = simhash.without_near_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(root))


def test_bit_counts_bound_the_distance():
    pairs = np.random.default_rng(2).integers(0, 2**63, (200, 2)).tolist()
    bars = lambda x: (x | x >> 1) & simhash.ODD_BITS | (x & x >> 1 & simhash.ODD_BITS) << 1
    masks = simhash.grid_masks(3, 5)
    for a, b in pairs:
        assert (bars(a) ^ bars(b)).bit_count() <= (a ^ b).bit_count()
        near = a ^ (1 << b % 64) ^ (1 << b % 61)
        assert any(bars(a) & mask == bars(near) & mask for mask in masks)


def test_repeated_passages(documents):
    rows = documents.collect()
    texts = [WORD.findall(row["text"] or "") for row in rows]
    for window in (2, 5, 35):
        seen = Counter(tuple(words[i : i + window]) for words in texts for i in range(len(words) - window + 1))
        want = Counter()
        for row, words in zip(rows, texts):
            gone = np.zeros(len(words), bool)
            for i in range(len(words) - window + 1):
                if seen[tuple(words[i : i + window])] > 1:
                    gone[i : i + window] = True
            want[row["doc_id"], len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone) if not g)] += 1
        left = substrings.remove_repeated(documents, window=window)
        assert Counter(map(tuple, left.select("doc_id", "n_words", "n_removed", "text").collect())) == want


def test_near_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 7)  # cells larger than a block are split
    random = np.random.default_rng(3)
    centers = random.standard_normal((6, 16))
    rows = [(n, (centers[n % 6] + 0.12 * random.standard_normal(16)).tolist(), n % 2) for n in range(120)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, None, 0), (203, [0.0] * 16, 0), (204, [float("nan")] * 16, 0),
             (205, [], 0), (206, [None] * 16, 0), (207, [1.0, 2.0], 0)]
    usable = [i for i, (_, v, label) in enumerate(rows) if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    linked = lambda i, j: i in usable and j in usable and rows[i][2] == rows[j][2] and len(rows[i][1]) == len(rows[j][1]) and cosine(rows[i][1], rows[j][1]) >= 0.93
    root = smallest_reachable(len(rows), linked)
    want = {(rows[i][0], sum(linked(i, j) for j in range(len(rows)) if j != i), rows[root[i]][0], root[i] == i) for i in range(len(rows))}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert set(map(tuple, vectors.near_duplicates(table, tables=40, bits=4).collect())) == want
