"""Text preparation jobs (normal forms, tokens, features, fingerprints) against plain-Python rules."""

from __future__ import annotations

import os

import duckdb
import pytest
import text_rules as T

from reviewlens.plans import content


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_text_preparation(spark, data_root, which):
    folder = os.path.join(data_root, which)
    cur = duckdb.connect().execute(
        "SELECT review_id, text, title, rating, ip FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS k "
        f"FROM read_parquet('{folder}/reviews.parquet')) WHERE k = 1"
    ).df()
    rows = list(cur.astype(object).where(cur.notna(), None).itertuples(index=False))
    got = {r.review_id: (r.basic, r.html, r.ml, r.social, r.alnum) for r in content.normalize_text(spark, folder).collect()}
    assert got == {r.review_id: (T.normalize(r.text) if r.text is not None else (None,) * 5) for r in rows}
    got = {r.review_id: (list(r.words), list(r.tokens), list(r.content_tokens)) for r in content.tokenize_reviews(spark, folder).collect()}
    assert got == {r.review_id: T.tokenize(r.text) for r in rows}
    got = {r.review_id: (r.text_length, r.word_count, r.capitals, round(r.punctuation_ratio, 12), r.exclamations, r.has_spam, r.has_free,
                         r.has_gift, r.rating) for r in content.text_features(spark, folder).collect()}
    assert got == {r.review_id: T.features(r.text, None if r.rating is None else int(r.rating)) for r in rows}
    got = {r.review_id: (r.ip_hash, r.content_hash, r.content_length) for r in content.content_fingerprints(spark, folder).collect()}
    assert got == {r.review_id: T.fingerprint(r.text, r.title, r.ip) for r in rows}
