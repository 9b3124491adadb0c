"""Window detectors: hand-built boundary cases and brute-force comparisons."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from compare import assert_same, duck

from reviewlens.operators import windows as W
from reviewlens.plans import accounts, behavior, behavior_sql


def _reviews(spark, minutes, product="B01", start=dt.datetime(2024, 3, 1)):
    rows = [(f"R{i:03d}", product, start + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    return spark.createDataFrame(rows, "review_id string, product_id string, ts timestamp")


def test_burst_includes_late_closing_window(spark):
    got = W.burst_members(_reviews(spark, [0, 10, 20, 70]), hours=1, n=3)
    assert sorted(r.review_id for r in got.collect()) == ["R000", "R001", "R002", "R003"]


def test_burst_two_groups(spark):
    got = W.burst_members(_reviews(spark, [0, 10, 20, 120, 130, 140]), hours=1, n=3)
    assert got.count() == 6


def test_burst_none(spark):
    assert W.burst_members(_reviews(spark, [0, 90, 120]), hours=1, n=5).count() == 0


def test_burst_evidence_is_first_closer(spark):
    got = {r.review_id: r for r in W.burst_members(_reviews(spark, [0, 10, 20, 30]), hours=1, n=3).collect()}
    assert got["R000"].burst_count == 3 and got["R003"].burst_count == 4


def test_burst_members_match_brute_force(spark, sf001):
    got = behavior.review_burst_members(spark, sf001, hours=2, n=10)
    assert_same(got, duck(sf001, behavior.BURST_MEMBERS_SQL))


def test_velocity_buckets_match_sql(spark, sf001):
    assert_same(behavior.velocity_buckets(spark, sf001), duck(sf001, behavior.VELOCITY_BUCKETS_SQL))


BEHAVIOR_CASES = [
    (behavior.polarity_bursts, "POLARITY_BURSTS_SQL"),
    (behavior.new_account_activity, "NEW_ACCOUNT_ACTIVITY_SQL"),
    (behavior.spam_accounts, "SPAM_ACCOUNTS_SQL"),
    (behavior.rating_outliers, "RATING_OUTLIERS_SQL"),
    (behavior.ip_activity, "IP_ACTIVITY_SQL"),
    (behavior.rapid_new_account, "RAPID_NEW_ACCOUNT_SQL"),
    (behavior.volume_zscore, "VOLUME_ZSCORE_SQL"),
    (behavior.trailing_velocity, "TRAILING_VELOCITY_SQL"),
    (behavior.rolling_velocity, "ROLLING_VELOCITY_SQL"),
    (accounts.product_rate_spike, "PRODUCT_RATE_SPIKE_SQL"),
]


@pytest.mark.parametrize("job,sql", BEHAVIOR_CASES, ids=[c[1] for c in BEHAVIOR_CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_behavior_matches_sql(spark, data_root, which, job, sql):
    folder = os.path.join(data_root, which)
    want = duck(folder, getattr(behavior_sql, sql))
    assert_same(job(spark, folder), want, list(want.columns))


def test_rapid_new_account_counts_the_last_hour(spark):
    # Made-up account and reviews: signed up at 10:00, seven reviews from 10:05 to 10:35, one a day later.
    start = dt.datetime(2024, 3, 1, 10, 0)
    reviews = spark.createDataFrame(
        [(f"R{i}", "A1", start + dt.timedelta(minutes=5 + 5 * i)) for i in range(7)] + [("R9", "A1", start + dt.timedelta(days=1, minutes=1))],
        "review_id string, reviewer_id string, ts timestamp",
    )
    reviewers = spark.createDataFrame([("A1", start), ("A2", None)], "reviewer_id string, created_at timestamp")
    got = {r.review_id: r.hour_count for r in W.rapid_new_account(reviews, reviewers).collect()}
    assert got == {"R5": 6, "R6": 7}


def test_trailing_counts_match_plain_loops(spark):
    # Made-up reviews in random order with equal times, window borders and null values.
    rng = random.Random(7)
    start = dt.datetime(2024, 3, 1)
    rows = [(f"R{i}", rng.choice(["P1", "P2"]), rng.choice(["a", "b", "c", None]), start + dt.timedelta(minutes=rng.randrange(0, 200, 5))) for i in range(120)]
    df = spark.createDataFrame(rows, "review_id string, product_id string, who string, ts timestamp")
    hour = 60 * W.MICROS_PER_MINUTE
    for before in (False, True):
        got = W.trailing_counts(df, "product_id", {"n": hour}, {"people": ("who", hour)}, strictly_before=before)
        want = {}
        for rid, product, who, ts in rows:
            window = [r for r in rows if r[1] == product and dt.timedelta(0) <= ts - r[3] <= dt.timedelta(hours=1)]
            if before:
                window = [r for r in window if r[3] < ts or r[0] == rid]
            want[rid] = (len(window), len({r[2] for r in window} - {None}))
        assert {r.review_id: (r.n, r.people) for r in got.collect()} == want
