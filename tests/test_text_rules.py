"""Text jobs against the plain-Python rules in ``text_rules`` on the small and the odd tables."""

from __future__ import annotations

import os

import duckdb
import pytest
import text_rules as T

from reviewlens.plans import content


def _inputs(folder):
    con = duckdb.connect()
    cur = con.execute(
        f"SELECT review_id, text, title, rating FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS k "
        f"FROM read_parquet('{folder}/reviews.parquet')) WHERE k = 1"
    ).df()
    cur = cur.astype(object).where(cur.notna(), None)
    lex = con.execute(f"SELECT lower(trim(term)) AS t, category AS c FROM read_parquet('{folder}/lexicon.parquet') WHERE active AND trim(term) <> ''").df()
    return list(cur.itertuples(index=False)), (lambda c: sorted(set(lex[lex.c == c].t)))


def _cases(rows, terms):
    return {
        "contact_spam": (lambda r: (r.hit_kind, r.hit), {r.review_id: v for r in rows if (v := T.contact_spam(r.text, terms("spam")))}),
        "external_links": (lambda r: (list(r.links), r.link_count, r.is_link_spam), {r.review_id: v for r in rows if (v := T.external_links(r.text))}),
        "style_anomalies": (lambda r: list(r.flags), {r.review_id: v for r in rows if (v := T.style_flags(r.text))}),
        "sentiment_label": (lambda r: r.sentiment, {r.review_id: T.sentiment(r.text, terms("positive"), terms("negative")) for r in rows}),
        "keyword_matches": (lambda r: (list(r.matched_terms), r.hits),
                            {r.review_id: v for r in rows if (v := T.keyword_matches(r.text, r.title, terms("fake_review")))}),
        "rating_text_mismatch": (lambda r: (list(r.reasons), r.points), {
            r.review_id: v for r in rows if (v := T.rating_text_mismatch(r.text, r.title, None if r.rating is None else int(r.rating)))
        }),
    }


@pytest.mark.parametrize("name", ["contact_spam", "external_links", "style_anomalies", "sentiment_label", "keyword_matches", "rating_text_mismatch"])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_text_job_matches_rule(spark, data_root, which, name):
    folder = os.path.join(data_root, which)
    rows, terms = _inputs(folder)
    pick, want = _cases(rows, terms)[name]
    got = {r.review_id: pick(r) for r in getattr(content, name)(spark, folder).collect()}
    assert got == want
