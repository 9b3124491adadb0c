"""Moderation, sentiment, pattern, fake-review, lexicon and stuffing jobs against plain-Python rules."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest
import text_rules as T

from reviewlens.operators import content as C
from reviewlens.plans import content

AS_OF = dt.datetime(2024, 5, 31)


class Inputs:
    def __init__(self, folder):
        con = duckdb.connect()
        cur = con.execute(
            "SELECT review_id, reviewer_id, upper(trim(product_id)) AS pid, text, title, rating FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY review_id ORDER BY ingested_at DESC) AS k FROM read_parquet('{folder}/reviews.parquet')) WHERE k = 1"
        ).df()
        self.rows = list(cur.astype(object).where(cur.notna(), None).itertuples(index=False))
        lex = con.execute(
            f"SELECT lower(trim(term)) AS t, category AS c, weight AS w, upper(trim(severity)) AS s FROM read_parquet('{folder}/lexicon.parquet') "
            "WHERE active AND trim(term) <> ''"
        ).df()
        self.lex = lex.astype(object).where(lex.notna(), None)
        acc = con.execute(f"SELECT reviewer_id, created_at FROM read_parquet('{folder}/reviewers.parquet')").df().astype(object)
        self.created = {r.reviewer_id: r.created_at for r in acc.itertuples(index=False)}
        self.top_product = con.execute(
            "WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS k "
            f"FROM read_parquet('{folder}/reviews.parquet')) WHERE k = 1) "
            "SELECT upper(trim(product_id)) AS p, count(*) AS n FROM c GROUP BY 1 ORDER BY n DESC, p LIMIT 1"
        ).fetchone()[0]
        prods = con.execute(f"SELECT upper(trim(product_id)) AS p, seller_id AS s FROM read_parquet('{folder}/products.parquet')").df()
        seller = prods[prods.p == self.top_product].s.iloc[0]
        self.competitors = set(prods[prods.s == seller].p)

    def terms(self, *cats):
        return sorted(set(self.lex[self.lex.c.isin(cats)].t))

    def age(self, rid):
        c = self.created.get(rid)
        if c is None or c != c:
            return None
        return math.floor((AS_OF - c.to_pydatetime().replace(tzinfo=None)).total_seconds() / 86400)


def fake_positive(inp):
    praise, out = inp.terms("fake_review"), {}
    for r in inp.rows:
        a = inp.age(r.reviewer_id)
        if a is None or r.rating != 5:
            continue
        if a < 30:
            out[r.review_id] = ("new_account_five_star", a)
        elif len((r.text or "").split()) < 15 and any(t in (r.text or "").lower() for t in praise) and a < 60:
            out[r.review_id] = ("short_generic_praise", a)
    return out


def fake_negative(inp):
    crit, out = inp.terms("negative"), {}
    for r in inp.rows:
        a = inp.age(r.reviewer_id)
        if a is None or r.rating != 1:
            continue
        if a < 30 and r.pid in inp.competitors:
            out[r.review_id] = ("new_account_competitor", a)
        elif len((r.text or "").split()) < 15 and any(t in (r.text or "").lower() for t in crit) and a < 60:
            out[r.review_id] = ("short_generic_criticism", a)
    return out


def term_hits(inp):
    best = {}
    for t, c, w, s in inp.lex.itertuples(index=False):
        w = float(w) if w is not None else 0.0
        key = (-w, c or "")
        if t not in best or key < best[t][0]:
            best[t] = (key, c, s, w)
    out = {}
    for r in inp.rows:
        low = (r.text or "").lower()
        hits = [(t, b[1], b[2], b[3]) for t, b in best.items() if t in low]
        score = min(1.0, sum(h[3] for h in hits))
        for h in hits:
            out[(r.review_id, h[0])] = (h[1], h[2], round(h[3], 9), round(score, 9))
    return out


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_text_jobs_match_rules(spark, data_root, which):
    folder = os.path.join(data_root, which)
    inp = Inputs(folder)
    rows = inp.rows
    got = {r.review_id: list(r.reasons) for r in content.moderate_content(spark, folder).collect()}
    assert got == {r.review_id: v for r in rows if (v := T.moderate(r.text, inp.terms("spam"), inp.terms("hate"), inp.terms("illegal"),
                                                                      inp.terms("positive"), inp.terms("negative")))}
    got = {r.review_id: (r.pos_count, r.neg_count, round(r.ratio, 9)) for r in content.extreme_sentiment(spark, folder).collect()}
    assert got == {r.review_id: v for r in rows if (v := T.extreme_sentiment(r.text, inp.terms("positive"), inp.terms("negative")))}
    got = {r.review_id: (list(r.patterns), round(r.score, 9)) for r in content.weighted_pattern_score(spark, folder).collect()}
    assert got == {r.review_id: v for r in rows if (v := T.weighted_patterns(
        r.text, inp.terms("fake_review"), inp.terms("spam", "incentivized"), inp.terms("negative")))}
    got = {r.review_id: (r.keyword_count, r.total_words, list(r.found_terms)) for r in content.keyword_stuffing(spark, folder).collect()}
    assert got == {r.review_id: v for r in rows if (v := T.keyword_stuffing(r.text, inp.terms("spam")))}
    assert {r.review_id: (r.reason, r.account_age_days) for r in content.fake_positive(spark, folder).collect()} == fake_positive(inp)
    assert {r.review_id: (r.reason, r.account_age_days) for r in content.fake_negative(spark, folder).collect()} == fake_negative(inp)
    got = {(r.review_id, r.term): (r.category, r.severity, round(r.weight, 9), round(r.content_score, 9))
           for r in content.lexicon_term_hits(spark, folder).collect()}
    assert got == term_hits(inp)


def test_keyword_stuffing_built_rows(spark):
    # Made-up review texts for the test.
    texts = [
        ("R1", "buy now buy now buy now buy now buy now"), ("R2", "Great blender. Buy now!"), ("R3", "nobuy now here rebuy nowhere"),
        ("R4", None), ("R5", "   "), ("R6", "click here, promo code inside, dm me " + "ok " * 20), ("R7", "ＷＨＡＴＳＡＰＰ whatsapp"),
    ]
    df = spark.createDataFrame(texts, "review_id string, text string")
    spam = ["buy now", "click here", "dm me", "promo code", "whatsapp", "ｗｈａｔｓａｐｐ"]
    got = {r.review_id: (r.keyword_count, r.total_words, list(r.found_terms)) for r in C.keyword_stuffing(df, spam).collect()}
    want = {rid: v for rid, t in texts if (v := T.keyword_stuffing(t, spam))}
    assert got == want and set(got) == {"R1", "R2", "R7"}
