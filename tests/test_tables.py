"""Table jobs against brute-force SQL over the same Parquet tables (regular and odd data)."""

from __future__ import annotations

import os

import pytest

from reviewlens.plans import  tables


def test_blocklist_refresh_rules(spark):
    # Made-up feed entries for the test.
    rows = [
        ("internal", "IP", "10.0.0.1 "), ("partner_a", "ip_address", "10.0.0.1"), ("partner_a", "IP", "10.0.0.2"),
        ("partner_b", " ip ", "10.0.0.2"), ("partner_b", "REVIEWER_ID", "a123"), ("internal", "ACCOUNT", "A999"),
        ("partner_a", "account", " a999 "), ("partner_a", "EMAIL", "x@example.com"), ("partner_c", "DOMAIN", "Spam.Example"),
    ]
    df = spark.createDataFrame(rows, "feed string, entity_type string, value string")
    from reviewlens.operators.accounts import refresh_blocklist

    got = {(r.entity_type, r.value): list(r.feeds) for r in refresh_blocklist(df).collect()}
    assert got == {("IP", "10.0.0.2"): ["partner_a", "partner_b"], ("ACCOUNT", "A123"): ["partner_b"], ("DOMAIN", "spam.example"): ["partner_c"]}


def test_exact_duplicate_presets(spark):
    import datetime as dt

    from reviewlens.operators.joins import exact_duplicates

    t0 = dt.datetime(2024, 5, 30, 12)
    long_text = "Great value, works as described and arrived on time!!"
    # Made-up reviews for the test.
    rows = [
        ("R1", "A1", "B1", "Same text", None, t0), ("R2", "A1", "b1 ", "same text ", None, t0),
        ("R3", "A2", "B2", long_text, "Nice", t0), ("R4", "A3", "B3", long_text.upper(), "nice", t0),
        ("R5", "A4", "B4", "Old copy", None, t0 - dt.timedelta(days=3)), ("R6", "A5", "B5", "Old copy", None, t0),
    ]
    df = spark.createDataFrame(rows, "review_id string, reviewer_id string, product_id string, text string, title string, ts timestamp")

    def ids(**kw):
        return sorted(r.review_id for r in exact_duplicates(df, **kw).collect())

    assert ids() == ["R3", "R4", "R5", "R6"]
    assert ids(scope="any") == ["R1", "R2", "R3", "R4", "R5", "R6"]
    assert ids(key="raw", scope="any") == ["R5", "R6"]
    assert ids(scope="different_product") == ["R3", "R4", "R5", "R6"]
    assert ids(key="alnum", min_length=50, scope="any") == ["R3", "R4"]
    assert ids(as_of="2024-05-31", hours=24) == ["R3", "R4"]
    assert ids(as_of="2024-05-31", hours=24, scope="any") == ["R1", "R2", "R3", "R4"]
