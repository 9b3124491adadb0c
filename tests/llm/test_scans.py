"""Licence statements, benchmark passages, languages and toxicity."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from reviewlens.llm import benchmarks, language, licenses, queries, toxicity


def test_every_rule_needs_its_keyword():
    rules = licenses.read_rules()
    assert len(rules) > 200
    for rule in rules:
        re.compile(rule.pattern)
        assert re.search(rf"(?<!\w){rule.keyword}(?!\w)", rule.pattern), rule


def test_licenses(spark, documents):
    rows = [(1, "Released under the MIT License, or CC-BY-NC 4.0. Under the MIT license!"), (2, "GNU Lesser General Public License"), (3, "a mitigated licence")]
    found = {r["doc_id"]: r for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    spans = [(e["label"], e["first_word"], e["end_word"]) for e in found[1]["licenses"]]
    assert ("mit", 1, 5) in spans and ("mit", 11, 15) in spans and ("cc-by-nc", 6, 9) in spans
    assert {e["label"] for e in found[2]["licenses"]} == {"lgpl"} and found[3]["licenses"] == [] and found[3]["n_words"] == 3
    assert licenses.scan(documents).count() == documents.count()
    assert licenses.scan(documents.limit(0)).count() == 0


def test_benchmark_passages_with_replaced_words(spark, documents):
    words = [f"item{n}" for n in range(30)]
    changed = [w if n % 9 else "other" for n, w in enumerate(words)]
    items = spark.createDataFrame([(1, " ".join(words)), (2, None), (3, "too short")], "item_id long, text string")
    rows = [(1, "before it " + " ".join(words) + " after"), (2, " ".join(changed)), (3, " ".join(words[:5])), (4, None), (5, " ".join(words[::-1]))]
    found = benchmarks.overlaps(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found} == {(1, 1, 2), (2, 1, 1)}  # the second text's first word was replaced
    assert benchmarks.overlaps(documents, items).count() == 0
    assert benchmarks.overlaps(documents, items.limit(0)).count() == 0


def test_no_allowed_replacement_hides_a_passage(spark):
    items, rows = [], []
    for size, replaced, every in ((8, 1, 1), (10, 2, 1), (12, 2, 1), (15, 3, 5), (20, 4, 23)):
        words = [f"item{size}x{n}" for n in range(size)]
        items.append((size, " ".join(words)))
        for gone in list(combinations(range(size), replaced))[::every]:
            rows.append((len(rows), size, " ".join(["before", *("other" if n in gone else w for n, w in enumerate(words)), "after"])))
    docs = spark.createDataFrame(rows, "doc_id long, size long, text string")
    found = benchmarks.overlaps(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(doc_id, size) for doc_id, size, _ in rows}


def compared(text, item, span=20, share=0.8):
    """Share and first word of the best match of two word lists, by laying them over each other at every shift."""
    size, found = min(span, len(item)), []
    for shift in range(-len(item), len(text)):
        same = [0 <= i + shift < len(text) and text[i + shift] == word for i, word in enumerate(item)]
        counts = [sum(same[i : i + size]) for i in range(len(item) - size + 1)]
        if max(counts) >= share * size:
            start = next(i for i, n in enumerate(counts) if n >= share * size)
            found.append((max(counts) / size, -(shift + same.index(True, start))))
    return max(found, default=None)


def test_overlaps_equal_a_comparison_of_all_places(spark, monkeypatch):
    chance = random.Random(8)
    items = [[chance.choice("abcdefghijklmnop") + str(n % 3) for _ in range(chance.randint(8, 60))] for n in range(25)]
    texts = []
    for n in range(200):
        item = chance.choice(items)
        start = chance.randrange(len(item))
        passage = [word if chance.random() > 0.08 * (n % 4) else "other" for word in item[start : start + 40]]
        before, after = ([chance.choice("abcdefgh") + "0" for _ in range(chance.randint(0, 30))] for _ in range(2))
        texts.append(before + passage * chance.randint(1, 2) + after)
    docs = spark.createDataFrame([(n, " ".join(t), 1, 2) for n, t in enumerate(texts)], "doc_id long, text string, _words int, share int")
    benchmark = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(items)], "item_id long, text string")
    best = {(i, j): found for i, text in enumerate(texts) for j, item in enumerate(items) if (found := compared(text, item))}
    want = {(*pair, -back, share) for pair, (share, back) in best.items()}
    assert len(want) > 60
    for bits in (27, 16):
        monkeypatch.setattr(benchmarks, "MOST_FILTER_BITS", bits)
        assert {tuple(row) for row in benchmarks.overlaps(docs, benchmark).collect()} == want


def test_leaks_of_the_benchmark(spark, small):
    clean = lambda text: re.sub(r"[^\w]+|_", " ", (text or "").lower()).split()
    docs = {r["doc_id"]: clean(r["text"]) for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    items = {r["item_id"]: clean(r["text"]) for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()}
    found = {(r["doc_id"], r["item_id"]): r["first_word"] for r in queries.benchmark_leaks(spark, small).collect()}
    whole = {(d, i) for d, text in docs.items() for i, item in items.items() if len(item) >= 8 and " ".join(item) in " ".join(text)}
    assert whole <= found.keys()
    assert all(docs[d][at] in items[i] for (d, i), at in found.items())


def test_masks_fit_between_any_replaced_words():
    for size in range(8, 21):
        places = [{start + o for o in mask} for mask in benchmarks.MASKS for start in range(size - max(mask))]
        for gone in combinations(range(size), size // 5):
            assert any(place.isdisjoint(gone) for place in places), (size, gone)


def test_languages(spark, documents, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    learn = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    model = language.fit(docs.where(learn))
    tested = language.identify(docs.where(~learn), model)
    assert tested.where("lang = lang_pred").count() >= 0.95 * tested.count()
    odd = {(r["doc_id"], r["lang_pred"] == "und") for r in language.identify(documents, model).collect()}
    assert {i for i, unknown in odd if unknown} == {4, 5, 8, 9}
    nothing = language.fit(docs.limit(0))
    assert language.identify(documents, nothing).where("lang_pred <> 'und'").count() == 0


def test_codewords_differ():
    for count in (1, 2, 4, 20):
        codes = language.codewords(count)
        assert len({tuple(row) for row in codes.tolist()}) == count or count == 1


def test_nearest_examples_are_exact():
    random = np.random.default_rng(4)
    draw = lambda: toxicity.weighted({f"t{n}": int(random.integers(1, 4)) for n in random.choice(40, 6, replace=False)}, {f"t{n}": 1 + n / 40 for n in range(40)})
    examples = [draw() for _ in range(500)]
    index = toxicity.BlockMaxIndex(examples)
    for query in (draw() for _ in range(50)):
        scores = sorted((sum(w * e.get(t, 0) for t, w in query.items()) for e in examples), reverse=True)[:9]
        assert np.allclose([s for s, _ in index.nearest(query, 9)], [s for s in scores if s > 0])


def test_toxicity(spark, documents):
    # Made-up texts in which one word marks the toxic ones.
    rows = [(n, f"plain text number{n} " + ("blockhead" if n % 4 == 0 else "friend"), int(n % 4 == 0)) for n in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    scores = toxicity.score(docs, model).join(docs, "doc_id").collect()
    assert all((r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in scores)
    assert toxicity.score(documents, model).where("toxicity between 0 and 1").count() == documents.count()
    blank = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic").limit(0))
    assert toxicity.score(documents, blank).where("toxicity = 0").count() == documents.count()
