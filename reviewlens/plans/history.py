"""Jobs for analysts and managers: histories, searches, reports, rule feedback, shared devices and the message archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.lexicon import active_terms
from reviewlens.functions.text import norm_product
from reviewlens.functions.time import MICROS_PER_DAY
from reviewlens.operators import content as C
from reviewlens.operators import graph
from reviewlens.operators import history as H
from reviewlens.operators import joins as J
from reviewlens.operators import scoring as R
from reviewlens.operators import windows as W
from reviewlens.operators.prep import current_reviews
from reviewlens.plans.behavior import velocity_rules
from reviewlens.plans.tables import flagged_candidates, reviewed, scored_flags
from reviewlens.session import job_store, stored
from reviewlens.sources.keyed import KeyedTable, latest
from reviewlens.sources.messages import review_items, route_items
from reviewlens.sources.tables import Tables
from reviewlens.streaming.jobs import ABUSE_CATEGORIES, audit_events, dead_letters, judge
from reviewlens.streaming.state import BatchTables, keep

ITEM = ("topic", "shard", "msg_offset", "item")


def account_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Rings of accounts connected through shared devices, over any number of steps."""
    return graph.account_rings(current_reviews(Tables(spark, folder).reviews, ["reviewer_id", "device_id"]))


def shared_origin_devices(spark: SparkSession, folder: str, limit: int = 5) -> DataFrame:
    """Devices that several accounts used within 24 hours, with the busiest such day; flagged above ``limit`` accounts."""
    cur = current_reviews(Tables(spark, folder).reviews, ["reviewer_id", "device_id", "ts"]).where("device_id <> ''")
    return W.busiest_days(cur, "device_id", "reviewer_id", MICROS_PER_DAY).withColumn("is_flagged", F.col("accounts") > limit)


def page_review_history(spark: SparkSession, folder: str, position: int = 20, size: int = 20) -> DataFrame:
    """The reviews after the one at ``position`` in the longest product history and the longest reviewer history."""
    t = Tables(spark, folder)
    cur = current_reviews(t.reviews, ["product_id", "reviewer_id", "rating", "ts"]).withColumn("product_id", norm_product("product_id"))
    cur = stored(cur, "review-histories")
    pages = []
    for kind, column in (("product", "product_id"), ("reviewer", "reviewer_id")):
        history = cur.where(F.col(column) == F.lit(H.most_frequent(cur, column)))
        cursor = H.history_cursor(history, position)
        page = H.history_after(history, cursor, size) if cursor else history.limit(0).withColumn("position", F.lit(0))
        pages.append(page.withColumn("kind", F.lit(kind)))
    return H.flagged_ones(pages[0].unionByName(pages[1]), t.decisions).select(
        "kind", "position", "review_id", "product_id", "reviewer_id", "rating", "ts", "is_flagged"
    )


def answer_searches(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's standard searches over the flagged reviews, numbered from 1."""
    t = Tables(spark, folder)
    cur = reviewed(t)
    flags = stored(scored_flags(t, cur), "rule-flags")
    names = flags.join(F.broadcast(t.rules.select("rule_id", "name")), "rule_id").groupBy("review_id").agg(F.array_sort(F.collect_set("name")).alias("rules"))
    candidates = flagged_candidates(t, cur, R.risk_score(flags, t.rules).select("review_id", "risk_score")).join(names, "review_id", "left").select(
        "review_id", norm_product("product_id").alias("product_id"), "reviewer_id", "ts", "text", "status", "score", "categories",
        F.coalesce("rules", F.array().cast("array<string>")).alias("rules"),
    )
    candidates = stored(candidates, "flagged-reviews")
    searches = [
        H.Search(),
        H.Search(category="duplicate_content"),
        H.Search(rule="duplicate_text", min_score=50),
        H.Search(product_id=H.most_frequent(candidates, "product_id")),
        H.Search(reviewer_id=H.most_frequent(candidates, "reviewer_id"), status="legitimate"),
        H.Search(text="burst"),
        H.Search(text="refund", since="2024-04-01", until="2024-05-01"),
    ]
    return H.answer_searches(candidates, searches)


def all_flags(t: Tables) -> DataFrame:
    """(review_id, rule_id) of the scored rules and of the detectors that only inform analysts."""
    cur = reviewed(t)
    detected = {
        "RL006": C.external_links(cur).where("is_link_spam"),
        "RL007": C.low_entropy(cur).where("is_low"),
        "RL010": C.style_anomalies(cur),
        "RL011": C.rating_text_mismatch(cur),
        "RL021": J.blocklist_matches(cur, t.blocklist),
    }
    by_id = [{**rule, "name": rule["rule_id"]} for rule in R.condition_rules(t.rules)]
    conditions = R.apply_conditions(cur, t.reviewers, t.products, by_id)
    flags = scored_flags(t, cur).unionByName(W.trailing_velocity(cur, velocity_rules(t.rules)).select("review_id", "rule_id"))
    flags = flags.unionByName(conditions.select("review_id", F.explode("matched_rules").alias("rule_id")))
    for rule_id, hits in detected.items():
        flags = flags.unionByName(hits.select("review_id", F.lit(rule_id).alias("rule_id")))
    return flags


def rule_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """How many reviews each rule flagged rightly and wrongly; wrong flags are logged in the job's store as ``false_flags``."""
    t = Tables(spark, folder)
    judged = stored(H.judged_flags(all_flags(t), t.decisions), "judged-flags")
    keep(judged.where("verdict = 'mark_legitimate'").select("rule_id", "review_id"), "rule_feedback", folder, "false_flags")
    return H.rule_feedback(judged, t.rules)


def daily_moderation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The managers' daily report. It is kept in the job's store, where another run replaces the rows of its days."""
    t = Tables(spark, folder)
    scores = R.risk_score(scored_flags(t), t.rules)
    report = H.daily_report(t.reviews, t.decisions, scores)
    columns = [name for name in report.columns if name != "report_date"]
    table = KeyedTable(spark, job_store(spark, "daily_moderation_report", folder), ["report_date"], latest(*columns))
    table.merge(report)
    return table.newest()


def reprocess_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the review table from the landed messages of all sources and judge every review.

    The latest item of a review counts; items without a review ID are one
    review if all their fields are equal. The job's store gets the table
    (``reviews``), rejected items (``dead_letters``) and an event per flagged
    review (``audit_events``), each under the number of the run.
    """
    t = Tables(spark, folder)
    raw = t.raw_messages.dropDuplicates(["topic", "shard", "msg_offset", "received_at", "payload"])
    routed = stored(route_items(review_items(raw)), "archive-items")
    received = raw.groupBy("topic", "shard", "msg_offset").agg(F.max("received_at").alias("received_at"))
    fields = ["product_id", "reviewer_id", "rating", "ts", "text"]
    same = [F.when(F.col("review_id").isNull(), F.col(name)).alias(f"_{name}") for name in fields]
    items = routed.where("route = 'valid'").join(received, ["topic", "shard", "msg_offset"])
    order = F.struct("received_at", *ITEM)
    latest = items.groupBy("review_id", *same).agg(F.max_by(F.struct("received_at", *ITEM, *fields), order).alias("_r")).select("review_id", "_r.*")
    latest = stored(latest.withColumn("ip", F.lit(None).cast("string")), "archive-reviews")
    verdicts = judge(latest, t.blocklist, active_terms(t.lexicon, ABUSE_CATEGORIES), key=ITEM)
    reviews = stored(latest.drop("ip").join(verdicts, list(ITEM)), "archive-verdicts")
    store = BatchTables(spark, job_store(spark, "reprocess_archive", folder))
    run = store.next_batch("reviews")
    store.write(dead_letters(routed, raw), "dead_letters", run)
    store.write(audit_events(reviews, ITEM, "received_at"), "audit_events", run)
    store.write(reviews, "reviews", run)
    return reviews.select(*ITEM, "review_id", *fields, "is_flagged", "reasons", "matched_terms")
