"""Scores, verdicts, classification and paging recomposed from the detector outputs they combine."""

from __future__ import annotations

import json
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import scoring
from reviewlens.plans import behavior, content, tables

SOURCES = {
    "RL004": content.contact_spam, "RL005": content.external_links, "RL008": content.keyword_stuffing,
    "RL009": content.repeated_words, "RL017": behavior.review_burst_members, "RL020": tables.exact_duplicate_groups,
    "RL022": content.extreme_sentiment,
}
SEVERITY = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]


def _ids(spark, job, folder):
    return {r.review_id for r in job(spark, folder).select("review_id").distinct().collect()}


@pytest.fixture(scope="module")
def parts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rules = {r.rule_id: r for r in spark.read.parquet(os.path.join(folder, "rules.parquet")).collect()}
    cur = {r.review_id for r in spark.read.parquet(os.path.join(folder, "reviews.parquet")).select("review_id").distinct().collect()}
    sets = {rule: _ids(spark, job, folder) for rule, job in SOURCES.items()}
    return folder, rules, cur, sets


def test_risk_score_and_verdicts(spark, parts):
    folder, rules, cur, sets = parts
    weight = {k: (r.weight if r.weight is not None else Decimal(0)) for k, r in rules.items()}
    fired = {rid: sorted(k for k, s in sets.items() if rid in s) for rid in cur}
    want = {rid: (len(f), min(Decimal(100), sum((weight[k] for k in f), Decimal(0)))) for rid, f in fired.items() if f}
    got = {r.review_id: (r.rule_count, r.risk_score) for r in tables.risk_score(spark, folder).collect()}
    assert got == want
    want = {}
    for rid, f in fired.items():
        reasons = list(dict.fromkeys(rules[k].name for k in f))
        sevs = [rules[k].severity.strip().upper() for k in f]
        want[rid] = (bool(reasons), reasons, sorted({rules[k].rule_type for k in f}),
                     max(sevs, key=SEVERITY.index) if sevs else None, "flagged" if reasons else "clean")
    got = {r.review_id: (r.is_flagged, list(r.reasons), list(r.sources), r.severity, r.status) for r in tables.collect_verdicts(spark, folder).collect()}
    assert got == want


def test_classify_abuse(spark, parts):
    folder, _, cur, _ = parts
    sig = {
        "rapid": _ids(spark, behavior.trailing_velocity, folder) | _ids(spark, behavior.rapid_new_account, folder),
        "stuffing": _ids(spark, content.keyword_stuffing, folder) | _ids(spark, content.repeated_words, folder),
        "rating": _ids(spark, behavior.rating_outliers, folder),
        "other": _ids(spark, content.contact_spam, folder) | _ids(spark, content.external_links, folder),
    }
    labels = {"rapid": "rapid_posting", "stuffing": "keyword_stuffing", "rating": "rating_manipulation", "other": "general"}
    want = {}
    for rid in cur:
        present = [k for k in ("rapid", "stuffing", "rating", "other") if rid in sig[k]]
        if present:
            want[rid] = (labels[present[0]], present)
    assert {r.review_id: (r.label, list(r.signals)) for r in tables.classify_abuse(spark, folder).collect()} == want


def test_paging(spark, parts):
    folder = parts[0]
    risk = sorted(((r.risk_score, r.review_id) for r in tables.risk_score(spark, folder).collect()), key=lambda x: (-x[0], x[1]))
    n = len(risk)
    want = {rid: (s, i + 1, n, max(1, math.ceil(n / 50))) for i, (s, rid) in enumerate(risk) if 100 <= i < 150}
    got = {r.review_id: (r.risk_score, r.position, r.total_rows, r.total_pages) for r in tables.page_flagged(spark, folder).collect()}
    assert got == want
    hi = [x for x in risk if x[0] > 20]
    want = {rid: (s, i + 1) for i, (s, rid) in enumerate(hi) if 20 <= i < 40} if len(hi) > 20 else {}
    assert {r.review_id: (r.risk_score, r.position) for r in tables.page_after_cursor(spark, folder).collect()} == want


def test_blended_score(spark, parts):
    from reviewlens.plans import accounts

    folder = parts[0]
    text, behavior_ = {}, {}
    for job, col in ((content.repeated_words, "confidence"), (content.extreme_sentiment, "confidence"), (content.lexicon_term_hits, "content_score")):
        for r in job(spark, folder).select("review_id", col).collect():
            text[r.review_id] = max(text.get(r.review_id, 0.0), r[col] or 0.0)
    for job in (accounts.rating_bias, accounts.new_account_volume):
        for r in job(spark, folder).select("reviewer_id", "score").collect():
            behavior_[r.reviewer_id] = max(behavior_.get(r.reviewer_id, 0.0), r.score or 0.0)
    authors = {r.review_id: r.reviewer_id for r in spark.read.parquet(os.path.join(folder, "reviews.parquet")).select("review_id", "reviewer_id").distinct().collect()}
    want = {}
    for rid, uid in authors.items():
        t, b = text.get(rid, 0.0), behavior_.get(uid, 0.0)
        if min(1.0, 0.4 * t + 0.6 * b) > 0:
            want[rid] = (round(t, 9), round(b, 9), round(min(1.0, 0.4 * t + 0.6 * b), 9), round(max(t, b), 9))
    got = {r.review_id: (round(r.text_score, 9), round(r.behavior_score, 9), round(r.blended, 9), round(r.max_family, 9))
           for r in tables.blended_score(spark, folder).collect()}
    assert got == want


QUEUE_BASE = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS k FROM reviews) WHERE k = 1),
d AS (SELECT DISTINCT * FROM decisions), dn AS (SELECT *, lower(trim(status)) AS s FROM d),
st AS (SELECT review_id, arg_max(s, (ts, event_id)) FILTER (WHERE s IN ('flagged','needs_investigation','abusive','legitimate','removed')) AS s
       FROM dn GROUP BY 1),
fl AS (SELECT review_id, coalesce(category, 'other') AS category, ts FROM d WHERE lower(trim(action)) = 'flag'),
x AS (SELECT c.review_id, c.text, coalesce(st.s, 'new') AS status, coalesce(r.risk_score, 0) AS score
      FROM cur c LEFT JOIN st USING (review_id) LEFT JOIN risk r USING (review_id))
"""

SEARCH_SQL = QUEUE_BASE + """
, cand AS (SELECT x.*, min(fl.ts) AS first_flagged_at, list_sort(list(DISTINCT fl.category)) AS categories FROM x JOIN fl USING (review_id) GROUP BY ALL)
SELECT review_id, status, score, first_flagged_at, categories FROM cand
WHERE status IN ('flagged', 'needs_investigation') AND score BETWEEN 25 AND 100
  AND CAST(first_flagged_at AS DATE) BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
  AND (contains(lower(coalesce(text, '')), 'refund') OR contains(lower(review_id), 'refund')
       OR list_contains(list_transform(categories, lambda c: contains(lower(c), 'refund')), true))
"""

QUEUE_SQL = QUEUE_BASE + """
, f AS (SELECT review_id, max(ts) AS flag_ts FROM fl GROUP BY 1),
rp AS (SELECT review_id, arg_max(source, ts) AS src, max(ts) AS rep_ts FROM (SELECT DISTINCT * FROM reports)
       WHERE report_id IN (SELECT report_id FROM valid) GROUP BY 1),
e AS (
  SELECT x.review_id, x.score, list_sort(list_filter([CASE WHEN f.flag_ts IS NOT NULL THEN 'system' END, rp.src], lambda s: s IS NOT NULL)) AS sources,
         greatest(f.flag_ts, rp.rep_ts) AS last_event, substr(coalesce(x.text, ''), 1, 100) AS snippet
  FROM x LEFT JOIN f USING (review_id) LEFT JOIN rp USING (review_id)
  WHERE (f.flag_ts IS NOT NULL OR rp.rep_ts IS NOT NULL) AND x.status IN ('flagged', 'needs_investigation', 'new')
)
SELECT *, CAST(row_number() OVER (ORDER BY score DESC, last_event DESC, review_id) AS INTEGER) AS rank FROM e QUALIFY rank <= 100
"""


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_search_and_queue(spark, data_root, which):
    import duckdb
    from compare import assert_same

    folder = os.path.join(data_root, which)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("reviews", "decisions", "reports"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.register("risk", tables.risk_score(spark, folder).toPandas())
    con.register("valid", tables.validate_reports(spark, folder).filter("is_valid").select("report_id").toPandas())
    want = con.execute(SEARCH_SQL).df()
    assert_same(tables.search_flagged(spark, folder), want, list(want.columns))
    want = con.execute(QUEUE_SQL).df()
    assert_same(tables.moderation_queue(spark, folder), want, list(want.columns))


def test_caller_rules_run_next_to_built_in_ones(spark, sf0001):
    t = tables.Tables(spark, sf0001)
    ctx = tables.rule_context(t)
    ctx.custom = {"custom_script": tables.short_extreme_rule}
    conditions = [r["rule_id"] for r in scoring.condition_rules(t.rules)]
    rows = scoring.custom_rules(ctx, t.rules.filter(F.col("rule_id").isin("RL005", "RL028", *conditions))).collect()
    assert {"RL005", "RL028"} <= {r.rule_id for r in rows} and all(r.reason for r in rows)
    matched = {r.review_id for r in tables.apply_conditions(spark, sf0001).collect()}
    assert {r.review_id for r in rows if r.rule_id in conditions} == matched


def test_unknown_keyword_mode_is_an_error(spark):
    ctx = scoring.RuleContext(reviews=spark.createDataFrame([("R1", "text")], "review_id string, text string"), lexicon=None, _terms={None: ["text"]})
    with pytest.raises(ValueError, match="keyword mode"):
        scoring.CONDITIONS["match_keywords"](ctx, {"mode": "fuzzy"})


# Made-up reviews, with one that fires and one that does not for each row-local rule.
TALKS = [
    ("R1", "Contact me: WhatsApp 1234567890 or a@b.com now please my friend of old", None, 3),
    ("R2", "See https://a.example/x and http://b.example and HTTPS://c.example for more of it all", None, 3),
    ("R3", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", None, 3),
    ("R4", "Free gift here, a free gift there, free gift anywhere, such a free thing", None, 3),
    ("R5", "Great, lovely and great again; lovely, lovely item that we use in our own kitchen", None, 5),
    ("R6", None, "Bad", 1),
    ("R7", "It came on a Tuesday and has worked well enough in our garden ever since then", "Title", 3),
]


@pytest.mark.parametrize("kind, params, fired", [
    ("match_keywords", {"terms": ["Gift", "GREAT"]}, {"R4", "R5"}),
    ("match_keywords", {"terms": ["Great"], "match_case": True, "n": 2, "require": "count"}, set()),
    ("match_keywords", {"terms": ["Great"], "match_case": True}, {"R5"}),
    ("match_keywords", {"terms": ["arden"], "mode": "word"}, set()),
    ("match_keywords", {"terms": ["free gift"], "mode": "padded", "require": "count", "n": 3}, {"R4"}),
    ("match_keywords", {"terms": ["gift"], "mode": "padded", "require": "count", "n": 3}, {"R4"}),
    ("match_keywords", {"terms": ["here"], "mode": "padded"}, set()),
    ("match_keywords", {"terms": [r"\bTUES\w+", r"x{9}"], "mode": "regex"}, {"R7"}),
    ("match_keywords", {"terms": [r"\bTUES\w+"], "mode": "regex", "match_case": True}, set()),
    ("match_keywords", {"terms": ["free", "gift"], "require": "all"}, {"R4"}),
    ("match_keywords", {"terms": ["bad"], "cols": ["text", "title"]}, {"R6"}),
    ("contact_spam", {}, {"R1", "R2", "R4"}),
    ("external_links", {"min_links": 3, "scheme_only": True}, {"R2"}),
    ("low_entropy", {"bits": 1.0}, {"R3", "R6"}),
    ("keyword_density", {"hits": 3}, {"R4"}),
    ("repeated_words", {"n": 3}, {"R2", "R4", "R5"}),
    ("repeated_phrases", {"lo": 2, "n": 3}, {"R4"}),
    ("style_anomalies", {}, {"R3", "R6"}),
    ("rating_text_mismatch", {}, {"R6"}),
    ("extreme_sentiment", {}, {"R5"}),
])
def test_rules_about_single_reviews(spark, kind, params, fired):
    reviews = spark.createDataFrame(TALKS, "review_id string, text string, title string, rating int")
    ctx = scoring.RuleContext(reviews=reviews, lexicon=None, _terms={("spam",): ["free gift"], ("positive",): ["great", "lovely"], ("negative",): ["bad"]})
    rules = spark.createDataFrame([("X1", "a rule", kind, json.dumps(params), True)], "rule_id string, name string, rule_type string, params string, enabled boolean")
    hits = scoring.rule_hits(ctx, rules).collect()
    assert {row["review_id"] for row in hits} == fired and {tuple(row)[1:] for row in hits} <= {("X1", "a rule")}


def test_every_rule_equals_its_own_detector(spark, parts):
    """The rules of the table, evaluated together, against one job per detector."""
    folder, rules, _, sets = parts
    got = {}
    for row in tables.apply_rules(spark, folder).collect():
        got.setdefault(row["rule_id"], set()).add(row["review_id"])
    velocity = {}
    for row in behavior.trailing_velocity(spark, folder).collect():
        velocity.setdefault(row["rule_id"], set()).add(row["review_id"])
    more = {
        "RL007": {r["review_id"] for r in content.low_entropy_text(spark, folder).where("is_low").collect()},
        "RL010": _ids(spark, content.style_anomalies, folder), "RL011": _ids(spark, content.rating_text_mismatch, folder),
        "RL021": _ids(spark, tables.blocklist_matches, folder),
    }
    for rule_id, want in {**sets, **velocity, **more}.items():
        assert got.get(rule_id, set()) == want, rule_id
