"""Small tables with odd rows for the corpus jobs."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: copies, null and empty texts, a null and a repeated ID, a very long text, a clashing column."""
    base = " ".join(f"word{n * 7919 % 501}" for n in range(60))
    rows = [
        (1, base, "en", 0), (2, base, "en", 0), (3, f"alpha {base} omega", "en", 0), (4, None, None, 1), (5, "", "en", 1),
        (6, "One two three", "en", 2), (6, "ÉTÉ über señor", "fr", 2), (None, "four five six seven", "en", 3),
        (7, "same " * 40_000, "en", 4), (8, " \t\n ", None, 5), (9, "123 456 !!", "en", 6), (9, "123 456 !!", "en", 6),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words long")


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")
