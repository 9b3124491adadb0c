"""Token counts against the sentencepiece library."""

from __future__ import annotations

import random

import sentencepiece

from reviewlens.llm import queries, tokens


def library_counts(texts):
    model = sentencepiece.SentencePieceProcessor(model_proto=tokens.model_file())
    return [len(ids) for ids in model.encode([text or "" for text in texts])]


def counted(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").selectExpr("*", "'x' as n_tokens", "id as `a.b`")
    found = tokens.count_tokens(rows, tokens.model_file())
    assert set(found.columns) == {"id", "text", "a.b", "n_tokens"}
    return [row["n_tokens"] for row in found.orderBy("id").collect()]


def test_odd_texts(spark):
    # Made-up texts with names of special tokens, runs and unknown characters.
    texts = [None, "", " ", "<s> </s><unk><0x41>", "▁▁ a", "é👍🏽 12　\x00", " \r\n\t x", "a" + " " * 300_000 + "b", "x" * 300_000]
    texts += [letter * n + "b" for letter in " =-a\t" for n in range(1, 70)]
    assert counted(spark, texts) == library_counts(texts)


def test_random_pieces(spark):
    chance, model = random.Random(5), sentencepiece.SentencePieceProcessor(model_proto=tokens.model_file())
    pieces = [model.id_to_piece(n) for n in range(259, model.vocab_size())]
    texts = ["".join(chance.choices(pieces, k=30)).replace("▁", chance.choice(["", " "])) for _ in range(3000)]
    texts += ["".join(chance.choices("abeinrst=- ", k=400)) for _ in range(500)]
    assert counted(spark, texts) == library_counts(texts)


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(tokens, "STRETCH", 10)
    text = "▁one▁▁▁▁two▁threefourfivesix▁▁seven▁"
    parts = list(tokens.stretches(text))
    assert "".join(parts) == text and len(parts) > 2 and all(part.startswith("▁") for part in parts)


def test_token_counts_of_documents(spark, small):
    texts = {row["doc_id"]: row["text"] for row in spark.read.parquet(f"{small}/documents.parquet").collect()}
    found = queries.token_counts(spark, small, 500).collect()
    want = zip(texts, texts.values(), library_counts(texts.values()))
    assert sorted(map(tuple, found)) == sorted((n, len((text or "").encode()), count, count > 500) for n, text, count in want)
