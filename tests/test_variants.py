"""Variants of detectors that differ from the defaults, on made-up rows."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from reviewlens.operators import content, windows

START = dt.datetime(2024, 4, 1)


def reviews(spark, counts, minutes):
    """One product with so many reviews in each bucket of ``minutes``."""
    rows = [(f"R{n}-{i}", " b01", START + dt.timedelta(minutes=minutes * n, seconds=i), 5) for n, count in enumerate(counts) for i in range(count)]
    return spark.createDataFrame(rows, "review_id string, product_id string, ts timestamp, rating int")


def test_spikes_against_all_of_the_last_24_hours(spark):
    counts = [2, 3] * 12 + [9, 0] + [3] * 22 + [30]
    found = windows.volume_zscore(reviews(spark, counts, 60), baseline_days=1, min_points=24).collect()
    assert [(r["window_start"], r["review_count"]) for r in found] == [(START + dt.timedelta(hours=24), 9)]  # later hours have a gap before them


def test_spikes_among_quarters_of_an_hour(spark):
    counts = [1, 2, 1, 1, 2, 1, 2, 2, 1, 9, 1, 2, 1, 1, 2, 1, 1, 1, 2, 1, 30, 11, 1, 25]
    want = []
    for n, count in enumerate(counts):
        known = counts[max(0, n - 96) : n + 1]
        if len(known) >= 5 and count >= 10 and count > statistics.mean(known) + 3 * statistics.stdev(known):
            want.append((START + dt.timedelta(minutes=15 * n), count, statistics.mean(known), pytest.approx(statistics.stdev(known))))
    found = windows.volume_zscore(reviews(spark, counts, 15), 1, 5, 3.0, 15, with_current=True, sample=True, min_count=10).orderBy("window_start").collect()
    assert want and [tuple(row)[1:5] for row in found] == want


@pytest.mark.parametrize("preset, fired", [("substring", {1, 2}), ("word", {1}), ("single", {1, 4}), ("named", {3})])
def test_shares_of_spam_terms(spark, preset, fired):
    filler = " ".join(f"word{n}" for n in range(34))
    rows = [(1, "free gift now", "Lamp"), (2, "freedom " + filler[:60], "Lamp"), (3, "Kettle steel " * 9 + filler, "Steel Kettle"), (4, "free " + " the" * 10 + " word" * 12, ""), (5, None, None)]
    table = spark.createDataFrame(rows, "id int, text string, product_name string")
    assert {row["id"] for row in table.where(content.keyword_share(["free", "gift"], preset)).collect()} == fired
