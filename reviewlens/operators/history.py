"""Pages of a product's or reviewer's history, dashboard searches, and reports on analysts' decisions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import text_or_empty, wtrim
from reviewlens.functions.time import micros, ts_lit
from reviewlens.operators.prep import one_row_join


def newest_first() -> list[Column]:
    return [F.col("ts").desc_nulls_last(), F.col("review_id").asc()]


def most_frequent(rows: DataFrame, column: str) -> str | None:
    """The value of ``column`` with the most rows, of equal ones the smallest."""
    top = rows.where(F.col(column).isNotNull()).groupBy(column).count().orderBy(F.desc("count"), column).first()
    return top[column] if top else None


def history_cursor(history: DataFrame, position: int) -> Row | None:
    """(us, review_id) of the review at ``position`` from 1, newest first: what a client keeps to read on."""
    return history.orderBy(*newest_first()).offset(position - 1).limit(1).select(micros("ts").alias("us"), "review_id").first()


def history_after(history: DataFrame, cursor: Row, size: int) -> DataFrame:
    """The next ``size`` reviews strictly after ``cursor``, newest first and those without a time last.

    The cursor becomes a filter, so a page costs a top-k whatever its place.
    ``position`` counts from 1 in the whole history.
    """
    us, review_id = micros("ts"), F.col("review_id") > cursor["review_id"]
    if cursor["us"] is None:
        after = F.col("ts").isNull() & review_id
    else:
        after = F.col("ts").isNull() | (us < cursor["us"]) | ((us == cursor["us"]) & review_id)
    page = history.where(after).orderBy(*newest_first()).limit(size)
    page = one_row_join(page, history.agg(F.count_if(~after).alias("_before")))
    rank = F.row_number().over(Window.orderBy(*newest_first()))
    return page.withColumn("position", (rank + F.col("_before")).cast("int")).drop("_before")


def flagged_ones(page: DataFrame, decisions: DataFrame) -> DataFrame:
    """``page`` with ``is_flagged``. A page is small by its size, so it is sent to the decisions, not these to it."""
    flags = decisions.where(F.lower(wtrim("action")) == "flag").select("review_id")
    hit = flags.join(F.broadcast(page.select("review_id")), "review_id", "left_semi").distinct().withColumn("is_flagged", F.lit(True))
    return page.join(hit, "review_id", "left").withColumn("is_flagged", F.coalesce("is_flagged", F.lit(False)))


@dataclass(frozen=True)
class Search:
    """Filters of one dashboard search; those left out exclude nothing. ``since`` is included, ``until`` is not."""

    product_id: str | None = None
    reviewer_id: str | None = None
    category: str | None = None
    rule: str | None = None
    status: str | None = None
    min_score: float | None = None
    max_score: float | None = None
    since: str | None = None
    until: str | None = None
    text: str | None = None

    def condition(self) -> Column:
        """Whether a candidate meets all given filters."""
        given = [F.col(name) == getattr(self, name) for name in ("product_id", "reviewer_id", "status") if getattr(self, name) is not None]
        if self.category is not None:
            given.append(F.array_contains("categories", self.category))
        if self.rule is not None:
            given.append(F.array_contains("rules", self.rule))
        if self.min_score is not None:
            given.append(F.col("score") >= self.min_score)
        if self.max_score is not None:
            given.append(F.col("score") <= self.max_score)
        if self.since is not None:
            given.append(F.col("ts") >= ts_lit(self.since))
        if self.until is not None:
            given.append(F.col("ts") < ts_lit(self.until))
        if self.text is not None:
            wanted = self.text.lower()
            places = [F.lower(text_or_empty(name)).contains(wanted) for name in ("review_id", "reviewer_id", "product_id", "text")]
            given.append(F.exists("rules", lambda name: F.lower(name).contains(wanted)) | places[0] | places[1] | places[2] | places[3])
        met = F.lit(True)
        for one in given:
            met = met & F.coalesce(one, F.lit(False))
        return met


def answer_searches(candidates: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """One row per search (numbered from 1) and candidate that meets it. One pass answers all searches."""
    numbers = F.array_compact(F.array(*(F.when(search.condition(), F.lit(n)) for n, search in enumerate(searches, start=1))))
    return candidates.withColumn("search", F.explode(numbers)).select(
        "search", "review_id", "product_id", "reviewer_id", "status", "score", "rules"
    )


def judged_flags(flags: DataFrame, decisions: DataFrame) -> DataFrame:
    """Distinct (review_id, rule_id) with ``verdict``, the analysts' last word on the review if there is one."""
    action = F.lower(wtrim("action"))
    verdicts = decisions.where(action.isin("confirm_abuse", "mark_legitimate")).groupBy("review_id").agg(
        F.max_by(action, F.struct("ts", "event_id")).alias("verdict")
    )
    return flags.select("review_id", "rule_id").distinct().join(verdicts, "review_id", "left")


def rule_feedback(judged: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule, the reviews that it flagged and how many of them analysts confirmed or cleared."""
    right, wrong = (F.count_if(F.coalesce(F.col("verdict") == v, F.lit(False))) for v in ("confirm_abuse", "mark_legitimate"))
    per = judged.groupBy("rule_id").agg(F.count("*").alias("flagged"), right.alias("confirmed"), wrong.alias("false_positives"))
    known = F.col("confirmed") + F.col("false_positives")
    return per.join(F.broadcast(rules.select("rule_id", "name")), "rule_id", "left").select(
        "rule_id", "name", "flagged", "confirmed", "false_positives",
        F.when(known > 0, F.col("false_positives") / known).alias("false_positive_rate"),
    )


def daily_report(reviews: DataFrame, decisions: DataFrame, scores: DataFrame) -> DataFrame:
    """Per UTC day: reviews delivered, flagged, removed, cleared and punished, flags by category, and the mean score.

    All counts are of distinct reviews, so repeated deliveries and events change
    nothing. ``scores`` has a risk_score per review; a flagged review without
    one counts as 0.
    """
    delivered = reviews.select(F.to_date("ingested_at").alias("report_date"), "review_id").where("report_date is not null").distinct()
    processed = delivered.groupBy("report_date").agg(F.count("review_id").alias("processed"))
    events = decisions.select(
        F.to_date("ts").alias("report_date"), "review_id", F.lower(wtrim("action")).alias("action"), F.coalesce("category", F.lit("other")).alias("category")
    ).where("report_date is not null").distinct()
    named = {"flagged": "flag", "removed": "remove", "not_abusive": "mark_legitimate", "banned": "ban"}
    actions = events.select("report_date", "review_id", "action").distinct()
    per_action = actions.groupBy("report_date").agg(
        *(F.count(F.when(F.col("action") == action, F.col("review_id"))).alias(name) for name, action in named.items())
    )
    per_category = events.where("action = 'flag' and review_id is not null").groupBy("report_date", "category").agg(F.count("*").alias("n"))
    by_category = per_category.groupBy("report_date").agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("category", "n")))).alias("category_counts"))
    flagged = actions.where("action = 'flag' and review_id is not null").join(scores.select("review_id", "risk_score"), "review_id", "left")
    mean = flagged.groupBy("report_date").agg(F.avg(F.coalesce(F.col("risk_score").cast("double"), F.lit(0.0))).alias("mean_score"))
    days = processed.join(per_action, "report_date", "full").join(by_category, "report_date", "left").join(mean, "report_date", "left")
    return days.select(
        "report_date", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("processed", *named)),
        F.coalesce("category_counts", F.create_map().cast("map<string,bigint>")).alias("category_counts"), "mean_score",
    )
