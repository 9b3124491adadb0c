"""Stored tables that batches are merged into, and the jobs that keep such tables."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from reviewlens.plans import accounts, history, tables
from reviewlens.sources.keyed import SLOTS, KeyedTable, latest


def rows(table):
    return sorted(map(tuple, table.read().collect()))


def batch(spark, *values):
    return spark.createDataFrame(values, "k string, n long, name string")


@pytest.fixture
def totals(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), ["k"], {"n": F.sum("n"), **latest("name")})


def test_each_batch_is_merged_once(spark, totals):
    assert totals.merge(batch(spark, ("a", 1, "x"), (None, 5, "y")), "first")
    assert totals.merge(batch(spark, ("a", 2, None), ("b", 3, "z")), "second")
    want = [("a", 3, None), ("b", 3, "z")]
    assert [r for r in totals.read().orderBy("k").collect() if r["k"]] == want
    assert not totals.merge(batch(spark, ("a", 2, None)), "second") and not totals.merge(batch(spark, ("a", 9, "w")), "first")
    assert {tuple(r) for r in totals.read().collect()} == {*want, (None, 5, "y")}


def test_replaced_rows_do_not_pile_up(spark, totals, tmp_path):
    for n in range(2 * SLOTS):
        totals.merge(batch(spark, ("a", 1, f"name {n}"), (f"k{n % 3}", 0, "z")).coalesce(1), str(n))
    assert rows(totals) == [("a", 2 * SLOTS, f"name {2 * SLOTS - 1}"), *((f"k{n}", 0, "z") for n in range(3))]
    assert len(totals.state().live) <= SLOTS // 2 and len(list(tmp_path.glob("rows-*"))) <= SLOTS
    assert not totals.merge(batch(spark, ("a", 1, "again")), "0")


def test_an_unfinished_merge_leaves_the_table_as_it_was(spark, totals, tmp_path):
    totals.merge(batch(spark, ("a", 1, "x")), "first")
    batch(spark, ("a", 100, "half")).write.parquet(f"{tmp_path}/rows-2")  # the job died before the new version was named
    assert rows(totals) == [("a", 1, "x")]
    totals.merge(batch(spark, ("a", 2, "y")), "second")
    assert rows(totals) == [("a", 3, "y")]
    totals.merge(batch(spark, ("b", 1, "z")), "third")
    assert [tuple(row) for row in totals.newest().collect()] == [("b", 1, "z")]


@pytest.mark.parametrize("job", [
    tables.merge_flags, tables.merge_counters, accounts.shared_origin_flags, history.daily_moderation_report,
])
def test_running_a_job_again_changes_nothing(spark, sf0001, job):
    first = {str(row) for row in job(spark, sf0001).collect()}
    again = [str(row) for row in job(spark, sf0001).collect()]
    assert first and len(again) == len(first) and set(again) == first


def test_flags_of_other_days_are_kept_apart(spark, sf001):
    now = {str(row) for row in accounts.shared_origin_flags(spark, sf001).collect()}
    earlier = {str(row) for row in accounts.shared_origin_flags(spark, sf001, "2024-05-30 12:00:00").collect()}
    assert now and earlier and now != earlier
    assert {str(row) for row in accounts.shared_origin_flags(spark, sf001).collect()} == now
