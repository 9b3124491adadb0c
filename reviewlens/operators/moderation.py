"""Table maintenance and moderation state, as set-based merges of a change table into a snapshot.

Merges are written so that replaying the same input changes nothing: either
the operation is idempotent by construction (last-write-wins, first-write-wins)
or values add up in a ``KeyedTable``, which merges every batch once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import norm_product, wtrim
from reviewlens.functions.time import ts_lit
from reviewlens.operators.prep import KNOWN_STATUSES, distinct_decisions, flag_events, latest_status


def upsert(target: DataFrame, changes: DataFrame, key: str, order: str, columns: Sequence[str], patch: bool = True) -> DataFrame:
    """Merge changes into a snapshot: the last write per key wins (by ``order``).

    With ``patch`` a null value keeps the previous one, so each column takes its
    last non-null value. ``updated_at`` is the greatest ``order`` applied. The
    result depends only on the set of rows, so applying the same changes again
    changes nothing.
    """
    both = target.select(key, order, *columns).unionByName(changes.select(key, order, *columns))
    if patch:
        aggs = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in columns]
    else:
        aggs = [F.max_by(c, F.col(order)).alias(c) for c in columns]
    return both.groupBy(key).agg(*aggs, F.max(order).alias("updated_at"))


def insert_new(stored: DataFrame, incoming: DataFrame, key: str, order: str) -> DataFrame:
    """First write wins: add the earliest incoming row of each key not yet stored."""
    cols = [c for c in stored.columns if c != key]

    def earliest(df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(F.min_by(F.struct(*cols), F.col(order)).alias("_r")).select(key, "_r.*")

    s = earliest(stored)
    fresh = earliest(incoming).join(s.select(key), key, "left_anti")
    return s.unionByName(fresh)


def flag_counts(flags: DataFrame) -> DataFrame:
    """Flag events folded per (review_id, category): first and last time and an event count."""
    return flags.groupBy("review_id", "category").agg(
        F.min("flagged_at").alias("first_flagged_at"), F.max("flagged_at").alias("last_flagged_at"), F.count(F.lit(1)).alias("score")
    )


def flag_folds() -> dict[str, Column]:
    """How stored and new flags of one review and category add up."""
    return {"first_flagged_at": F.min("first_flagged_at"), "last_flagged_at": F.max("last_flagged_at"), "score": F.sum("score")}


def closed_status(decisions: DataFrame) -> DataFrame:
    """Reviews whose latest known status closes a case (abusive, legitimate, removed)."""
    st = latest_status(decisions)
    return st.filter(F.col("status").isin("abusive", "legitimate", "removed"))


def with_flag_status(merged: DataFrame, decisions: DataFrame) -> DataFrame:
    """A new flag never reopens a decided review: keep its closing status, else flagged."""
    st = closed_status(decisions).withColumnRenamed("status", "_closed")
    out = merged.join(st, "review_id", "left")
    return out.withColumn("status", F.coalesce("_closed", F.lit("flagged"))).drop("_closed")


def hourly_counters(reviews: DataFrame) -> DataFrame:
    """Per product and UTC hour: count, sorted review IDs and the last review time."""
    r = reviews.filter(F.col("ts").isNotNull()).withColumn("product_id", norm_product("product_id"))
    return r.groupBy("product_id", F.date_trunc("hour", "ts").alias("window_start")).agg(
        F.count(F.lit(1)).alias("review_count"), F.array_sort(F.collect_list("review_id")).alias("review_ids"), F.max("ts").alias("last_ts")
    )


def counter_folds() -> dict[str, Column]:
    """How stored and new counters of one product and hour add up."""
    ids = F.array_sort(F.array_distinct(F.flatten(F.collect_list("review_ids"))))
    return {"review_count": F.sum("review_count"), "review_ids": ids, "last_ts": F.max("last_ts")}


def decision_validity(decisions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct decisions with a ``reject_reason``: unknown_status, unknown_review, or null when valid."""
    d = distinct_decisions(decisions)
    known = reviews.select(F.col("review_id").alias("_rid"), F.lit(True).alias("_known"))
    d = d.join(known, F.col("review_id") == F.col("_rid"), "left").drop("_rid")
    reason = F.when(~F.coalesce(F.col("status_n").isin(*KNOWN_STATUSES), F.lit(False)), "unknown_status").when(
        F.col("_known").isNull(), "unknown_review"
    )
    return d.withColumn("reject_reason", reason).drop("_known")


def apply_decisions(decisions: DataFrame, reviews: DataFrame) -> DataFrame:
    """The latest valid decision per review sets status, analyst, note, time; category only when abusive."""
    d = decision_validity(decisions, reviews).filter(F.col("reject_reason").isNull())
    latest = d.groupBy("review_id").agg(
        F.max_by(F.struct(F.col("status_n").alias("status"), F.col("actor").alias("analyst"), "note", F.col("ts").alias("decided_at"), "category"),
                 F.struct("ts", "event_id")).alias("_d")
    )
    return latest.select(
        "review_id", "_d.status", "_d.analyst", "_d.note", "_d.decided_at",
        F.when(F.col("_d.status") == "abusive", F.col("_d.category")).alias("category"),
        (F.col("_d.status") == "removed").alias("is_deleted"),
    )


def audit_trail(decisions: DataFrame) -> DataFrame:
    """Each review's ordered moderation history with old and new status."""
    d = distinct_decisions(decisions)
    w = Window.partitionBy("review_id").orderBy("ts", "event_id")
    return d.select(
        "event_id", "review_id", F.row_number().over(w).cast("int").alias("seq"), F.lower("action").alias("action"), "actor",
        F.lag("status_n").over(w).alias("old_status"), F.col("status_n").alias("new_status"), "ts",
    )


def reviewer_history(reviews: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per reviewer: submitted, flagged (clamped at zero) and abusive totals with their last times.

    The flagged total is a walk of +1 (flag) and -1 (mark_legitimate) steps that
    never goes below zero; its final value is S_n - min(0, min_k S_k) for the
    running sums S_k, computed with one running-sum window.
    """
    r = reviews.select("review_id", "reviewer_id", "ts")
    d = distinct_decisions(decisions).join(r.select("review_id", "reviewer_id"), "review_id")
    step = F.when(F.col("action_n") == "flag", 1).when(F.col("action_n") == "mark_legitimate", -1)
    walk = d.select("reviewer_id", "ts", "event_id", step.alias("_step")).filter(F.col("_step").isNotNull())
    w = Window.partitionBy("reviewer_id").orderBy("ts", "event_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walk = walk.withColumn("_s", F.sum("_step").over(w))
    flagged = walk.groupBy("reviewer_id").agg(
        (F.max_by("_s", F.struct("ts", "event_id")) - F.least(F.lit(0), F.min("_s"))).alias("flagged")
    )
    dec = d.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("_events"),
        F.count_if(F.col("action_n") == "confirm_abuse").alias("abusive"),
        F.max(F.when(F.col("action_n") == "flag", F.col("ts"))).alias("last_flagged_at"),
        F.max(F.when(F.col("action_n") == "confirm_abuse", F.col("ts"))).alias("last_abusive_at"),
    )
    sub = r.groupBy("reviewer_id").agg(F.count(F.lit(1)).alias("_reviews"), F.max("ts").alias("last_submitted_at"))
    x = sub.join(dec, "reviewer_id", "left").join(flagged, "reviewer_id", "left")
    return x.select(
        "reviewer_id",
        (F.col("_reviews") + F.coalesce("_events", F.lit(0))).alias("submitted"),
        F.coalesce("flagged", F.lit(0)).cast("long").alias("flagged"),
        F.coalesce("abusive", F.lit(0)).alias("abusive"),
        "last_submitted_at", "last_flagged_at", "last_abusive_at",
    )


def build_cases(decisions: DataFrame, severity: str = "Medium") -> DataFrame:
    """One investigation case per moderated review: status, assignee, ordered notes, tags, times."""
    d = distinct_decisions(decisions)
    known = F.col("status_n").isin(*KNOWN_STATUSES)
    order = F.struct("ts", "event_id")
    human = F.lower(wtrim("actor")) != "system"
    per = d.groupBy("review_id").agg(
        F.max_by(F.when(known, F.col("status_n")), F.when(known, order)).alias("_status"),
        F.max_by(F.when(human, F.col("actor")), F.when(human, order)).alias("assignee"),
        F.sort_array(F.collect_list(F.when(F.col("note").isNotNull(), F.struct("ts", "event_id", "note")))).alias("_notes"),
        F.array_sort(F.collect_set("category")).alias("tags"),
        F.min("ts").alias("opened_at"), F.max("ts").alias("updated_at"),
    )
    return per.select(
        "review_id", F.coalesce("_status", F.lit("new")).alias("status"), F.lit(severity).alias("severity"), "assignee",
        F.transform("_notes", lambda s: s["note"]).alias("notes"), "tags", "opened_at", "updated_at",
    )


def flags_with_status(decisions: DataFrame, as_of=None) -> DataFrame:
    """Flag rows joined to their review's latest known status (new when none)."""
    f = flag_events(decisions)
    if as_of is not None:
        f = f.filter(F.col("flagged_at") <= ts_lit(as_of))
    st = latest_status(decisions)
    return f.drop("status_n").join(st, "review_id", "left").withColumn("status", F.coalesce("status", F.lit("new")))
