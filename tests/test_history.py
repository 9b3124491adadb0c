"""Histories, searches, reports and rule feedback on small rows made up for the tests."""

from __future__ import annotations

import base64
import datetime as dt
import json

from reviewlens.operators import refresh
from reviewlens.operators import graph
from reviewlens.operators import history as H
from reviewlens.session import job_store
from reviewlens.streaming.state import BatchTables, keep, latest_version

DAY = dt.datetime(2024, 5, 1, 12)


def test_pages_show_every_review_once(spark):
    times = [None if n % 5 == 0 else DAY + dt.timedelta(hours=n // 6) for n in range(40)]  # many reviews share a time or have none
    rows = [(f"R{n:02}", ts) for n, ts in enumerate(times)]
    history = spark.createDataFrame(rows, "review_id string, ts timestamp")
    want = [r for r, _ in sorted(rows, key=lambda row: (row[1] is None, -(row[1] or DAY).timestamp(), row[0]))]
    got = want[:1]
    while (cursor := H.history_cursor(history, len(got))) and (page := H.history_after(history, cursor, 7).orderBy("position").collect()):
        assert [r["position"] for r in page] == list(range(len(got) + 1, len(got) + 1 + len(page)))
        got += [r["review_id"] for r in page]
    assert got == want


def test_searches(spark):
    rows = [
        ("R1", "B1", "A1", DAY, "Asked for a REFUND", "new", 60, ["spam"], ["duplicate_text"]),
        ("R2", "B1", "A2", None, None, "flagged", 10, ["other"], []),
        ("R3", "B2", None, DAY, "fine", "flagged", 80, ["spam", "other"], ["refund_words"]),
    ]
    columns = "review_id string, product_id string, reviewer_id string, ts timestamp, text string, status string, score int, categories array<string>, rules array<string>"
    searches = [
        H.Search(), H.Search(category="other"), H.Search(rule="duplicate_text", min_score=50), H.Search(text="refund"), H.Search(since="2024-05-01", until="2024-05-02"),
        H.Search(product_id="B1", status="flagged", max_score=10), H.Search(reviewer_id="A9"),
    ]
    found = H.answer_searches(spark.createDataFrame(rows, columns), searches).collect()
    got = [{r["review_id"][1:] for r in found if r["search"] == n} for n in range(1, 8)]
    assert ["".join(sorted(ids)) for ids in got] == ["123", "23", "1", "13", "13", "2", ""]


def decisions(spark):
    rows = [
        ("E1", "R1", " Flag", "spam", DAY), ("E2", "R1", "flag", None, DAY), ("E2", "R1", "flag", None, DAY), ("E3", "R2", "ban", None, DAY),
        ("E4", "R1", "confirm_abuse", None, DAY), ("E5", "R1", "MARK_LEGITIMATE", None, DAY + dt.timedelta(days=1)),
        ("E6", "R2", "confirm_abuse", None, DAY), ("E7", "R1", "flag", "spam", DAY + dt.timedelta(days=2)), ("E8", "R3", "flag", "spam", DAY),
    ]
    return spark.createDataFrame(rows, "event_id string, review_id string, action string, category string, ts timestamp")


def test_rule_feedback(spark):
    flags = spark.createDataFrame([("R1", "A"), ("R1", "A"), ("R2", "A"), ("R3", "A"), ("R3", "B")], "review_id string, rule_id string")
    rules = spark.createDataFrame([("A", "first"), ("B", "second")], "rule_id string, name string")
    judged = H.judged_flags(flags, decisions(spark))
    assert {tuple(r) for r in H.rule_feedback(judged, rules).collect()} == {("A", "first", 3, 1, 1, 0.5), ("B", "second", 1, 0, 0, None)}


def test_daily_report(spark):
    reviews = spark.createDataFrame([("R1", DAY), ("R1", DAY), ("R1", DAY - dt.timedelta(days=1)), ("R2", DAY), ("R4", None)], "review_id string, ingested_at timestamp")
    scores = spark.createDataFrame([("R1", 30)], "review_id string, risk_score int")
    report = {str(r["report_date"]): tuple(r)[1:] for r in H.daily_report(reviews, decisions(spark), scores).collect()}
    assert report == {
        "2024-04-30": (1, 0, 0, 0, 0, {}, None),
        "2024-05-01": (2, 2, 0, 0, 1, {"spam": 2, "other": 1}, 15.0),
        "2024-05-02": (0, 0, 0, 1, 0, {}, None),
        "2024-05-03": (0, 1, 0, 0, 0, {"spam": 1}, 30.0),
    }


def test_rings_follow_long_chains(spark):
    # Accounts 0 to 49 form a chain over shared devices; the others share none.
    rows = [(f"A{n * 37 % 50:02}", f"D{d}") for n in range(50) for d in (n, n + 1)] + [("B1", ""), ("B2", ""), ("B3", None), ("A00", None), (None, "D1")]
    rings = graph.account_rings(spark.createDataFrame(rows, "reviewer_id string, device_id string")).collect()
    assert len(rings) == 50 and {tuple(r)[1:] for r in rings} == {("A00", 50, 51, 101)}


def test_kept_tables_add_runs_and_replace_rows(spark, tmp_path):
    folder = str(tmp_path)  # stands for an input folder no other test uses
    for n, rows in enumerate([[("a", 1), ("b", 1)], [("b", 2)], []]):
        assert {tuple(r) for r in keep(spark.createDataFrame(rows, "name string, n int"), "a_job", folder, "totals").collect()} == set(rows), n
    stored = BatchTables(spark, job_store(spark, "a_job", folder)).read("totals", "name string, n int")
    assert {tuple(r) for r in latest_version(stored, ["name"]).collect()} == {("a", 1), ("b", 2)}


def test_accounts_back_after_a_silence(spark):
    """Made-up accounts: one returns with five reviews, one a moment too early, one with too few."""
    at = lambda days, hours=0, micros=0: dt.datetime(2024, 3, 1) + dt.timedelta(days=days, hours=hours, microseconds=micros)
    rows = [("A", "p", at(0), "1.1.1.1", "")] + [("A", f"P{n % 3} ", at(31, 6 * n), "1.1.1.1" if n else "2.2.2.2", "d") for n in range(6)]
    rows += [("B", "p", at(0), "x", None)] + [("B", "p", at(30, n), "y", None) for n in range(5)]
    rows += [("C", "p", at(0), "x", None)] + [("C", "p", at(40, n), "y", None) for n in range(4)] + [("D", "p", dt.datetime(1970, 1, 1, 5), "x", None)]
    rows += [("E", "p", at(0), "x", None)] + [("E", "p", at(30, n, 1), "y", None) for n in range(5)]
    found = refresh.hijacked_accounts(spark.createDataFrame(rows, "reviewer_id string, product_id string, ts timestamp, ip string, device_id string"))
    assert {tuple(row) for row in found.collect()} == {("A", at(31), at(0), 5, 3, 1, 1), ("E", at(30, 0, 1), at(0), 5, 1, 1, 0)}
