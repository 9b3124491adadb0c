"""Text detectors against plain-Python statements of their rules, on built rows and on the small tables."""

from __future__ import annotations

import math
import os
import re
import string
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import content as C
from reviewlens.operators.prep import current_reviews

STOP = {"this", "is", "a", "an", "the", "i", "it", "to", "and", "for", "with", "my", "me", "you", "not", "of", "product", "review", "in"}

ODD_TEXTS = [
    None, "", "   ", "word", "great great great product", "buy now buy now buy now",
    "A b c a b c a b c", "tab\tpadded text​here", "ÜBER über Über über", "!!! ??? ...",
    "one two three four one two three four five", "x" * 6000, "<b>bold</b> text text text", "emoji 😀 😀 😀 😀",
]


def phrase_rule(text):
    t = (text or "").lower()
    t = t.translate(str.maketrans("", "", string.punctuation))
    w = t.split()
    for size in (3, 4, 5):
        firsts, counts = {}, Counter()
        for i in range(len(w) - size + 1):
            g = " ".join(w[i:i + size])
            counts[g] += 1
            firsts.setdefault(g, i)
        rep = [g for g, c in counts.items() if c >= 2]
        if rep:
            g = min(rep, key=lambda x: firsts[x])
            return g, size, counts[g]
    return None


def words_rule(text):
    toks = re.findall(r"\w+", (text or "").lower())
    cand = [t for t in toks if len(t) > 2 and t not in ("the", "and")]
    c = Counter(cand)
    for t in dict.fromkeys(cand):
        if c[t] >= 3:
            return t, c[t]
    return None


def keywords_rule(text):
    toks = [t for t in re.findall(r"\w+", (text or "").lower()) if len(t) > 2 and t not in STOP]
    c = Counter(toks)
    first = {t: toks.index(t) for t in c}
    return sorted(c, key=lambda t: (-c[t], first[t]))[:3]


def entropy_rule(text):
    t = (text or "").lower()
    if not t:
        return 0.0
    c = Counter(t)
    n = len(t)
    return -sum(v / n * math.log2(v / n) for v in c.values())


def _frame(spark, texts):
    rows = [(f"R{i:03d}", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "review_id string, text string")


def _texts(spark, folder):
    cur = current_reviews(spark.read.parquet(os.path.join(folder, "reviews.parquet")), ["text"])
    return cur.toPandas()


@pytest.fixture(scope="module")
def small_texts(spark, data_root):
    return _texts(spark, os.path.join(data_root, "sf0.001"))


def _check_phrases(spark, pdf):
    df = spark.createDataFrame(pdf[["review_id", "text"]]) if isinstance(pdf, pd.DataFrame) else pdf
    got = {r.review_id: (r.phrase, r.phrase_words, r.occurrences) for r in C.repeated_phrases(df).collect()}
    want = {}
    for rid, text in df.select("review_id", "text").collect():
        r = phrase_rule(text)
        if r:
            want[rid] = r
    assert got == want


def test_repeated_phrases_built_rows(spark):
    _check_phrases(spark, _frame(spark, ODD_TEXTS))


def test_repeated_phrases_small_tables(spark, small_texts):
    _check_phrases(spark, small_texts)


@pytest.mark.parametrize("which", ["built", "small"])
def test_repeated_words(spark, small_texts, which):
    df = _frame(spark, ODD_TEXTS) if which == "built" else spark.createDataFrame(small_texts)
    got = {r.review_id: (r.word, r.word_count) for r in C.repeated_words(df).collect()}
    want = {rid: w for rid, t in df.select("review_id", "text").collect() if (w := words_rule(t))}
    assert got == want


@pytest.mark.parametrize("which", ["built", "small"])
def test_top_keywords(spark, small_texts, which):
    df = _frame(spark, ODD_TEXTS) if which == "built" else spark.createDataFrame(small_texts)
    got = {r.review_id: list(r.keywords) for r in C.top_keywords(df).collect()}
    want = {rid: keywords_rule(t) for rid, t in df.select("review_id", "text").collect()}
    assert got == want


@pytest.mark.parametrize("which", ["built", "small"])
def test_entropy(spark, small_texts, which):
    df = _frame(spark, ODD_TEXTS) if which == "built" else spark.createDataFrame(small_texts)
    got = {r.review_id: r.entropy for r in C.low_entropy(df).collect()}
    for rid, t in df.select("review_id", "text").collect():
        assert got[rid] == pytest.approx(entropy_rule(t), abs=1e-9)


def test_large_term_lists_match_plain_python(spark):
    # Made-up terms: 50,000 numbered codes, some with characters that are special in patterns.
    terms = [f"code{i}" if i % 3 else f"c+{i}.x" for i in range(50_000)]
    texts = [None, "", "code1 code10 and xcode100", "c+300.x c+300.x (c+3.x)", "c+300yx code49999"]
    df = _frame(spark, texts).withColumn("title", F.lit("code2"))
    whole = {f"R{i:03d}": [t for t in terms if re.search(rf"(?<!\w){re.escape(t)}(?!\w)", text or "")]
             for i, text in enumerate(texts) if text}
    got = {r.review_id: r.matched_terms for r in C.keyword_matches(df, terms, min_terms=1).collect()}
    assert got == {f"R{i:03d}": sorted({*whole.get(f"R{i:03d}", []), "code2"}) for i in range(len(texts))}
    table = [{"term": t, "category": "spam", "severity": "LOW", "weight": 0.1} for t in terms]
    hits = {(r.review_id, r.term) for r in C.lexicon_term_hits(df, table).collect()}
    assert hits == {(f"R{i:03d}", t) for i, text in enumerate(texts) for t in terms if t in (text or "")}
