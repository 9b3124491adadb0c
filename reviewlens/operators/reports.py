"""Dashboard reports, search, paging and the analysts' queue.

Paging uses ``orderBy().offset().limit()`` so Spark plans a top-k
(``TakeOrderedAndProject``) instead of numbering every row in one partition;
positions are computed only on the returned page.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import text_or_empty
from reviewlens.functions.time import as_instant, ts_lit
from reviewlens.operators.accounts import since
from reviewlens.operators.prep import one_row_join


def flag_summary(flags: DataFrame, as_of) -> DataFrame:
    """Totals by status and category: flag rows, distinct reviews, and flags of the last day.

    ``flags`` carries review_id, category, flagged_at and the review's status.
    """
    f = flags.filter(F.col("flagged_at") <= ts_lit(as_of))
    recent = F.count_if(F.col("flagged_at") >= since(as_of, hours=24))
    aggs = [F.count(F.lit(1)).alias("flags"), F.count_distinct("review_id").alias("reviews"), recent.alias("recent")]
    total = f.groupBy().agg(*aggs).select(F.lit("total").alias("dimension"), F.lit("all").alias("value"), "flags", "reviews", "recent")
    by_status = f.groupBy(F.col("status").alias("value")).agg(*aggs).select(F.lit("status").alias("dimension"), "value", "flags", "reviews", "recent")
    by_cat = f.groupBy(F.col("category").alias("value")).agg(*aggs).select(F.lit("category").alias("dimension"), "value", "flags", "reviews", "recent")
    return total.unionByName(by_status).unionByName(by_cat)


def flag_trend(flags: DataFrame, start: str, end: str, category: str = "spam") -> DataFrame:
    """Flags per UTC day from start to end inclusive, zero-filled, with the count of one category."""
    spark = flags.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(as_instant(start).date()), F.lit(as_instant(end).date()), F.expr("interval 1 day"))).alias("day")
    )
    daily = flags.groupBy(F.to_date("flagged_at").alias("day")).agg(
        F.count(F.lit(1)).alias("_f"), F.count_if(F.col("category") == category).alias("_s")
    )
    out = days.join(daily, "day", "left")
    return out.select("day", F.coalesce("_f", F.lit(0)).alias("flags"), F.coalesce("_s", F.lit(0)).alias("spam_flags"))


def category_breakdown(flags: DataFrame, start: str, end: str) -> DataFrame:
    """Flags per category in [start, end), with distinct reviews and the category's share."""
    f = flags.filter((F.col("flagged_at") >= ts_lit(start)) & (F.col("flagged_at") < ts_lit(end)))
    per = f.groupBy("category").agg(F.count(F.lit(1)).alias("flags"), F.count_distinct("review_id").alias("reviews"))
    total = f.agg(F.count(F.lit(1)).alias("_all"))
    return one_row_join(per, total).select("category", "flags", "reviews", (F.col("flags") / F.col("_all")).alias("share"))


def top_flagged_products(flags: DataFrame, reviews: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Products with the most flagged current reviews (ties to the smaller ID), with names and ranks."""
    x = flags.join(reviews.select("review_id", "product_id"), "review_id")
    per = x.groupBy("product_id").agg(F.count_distinct("review_id").alias("flagged_reviews"), F.count(F.lit(1)).alias("flags"))
    top = per.orderBy(F.col("flagged_reviews").desc(), F.col("product_id")).limit(k)
    w = Window.orderBy(F.col("flagged_reviews").desc(), F.col("product_id"))
    top = top.withColumn("rank", F.row_number().over(w).cast("int"))
    names = products.select(F.col("product_id").alias("_pid"), "name")
    return top.join(names, F.col("product_id") == F.col("_pid"), "left").select("product_id", "name", "flagged_reviews", "flags", "rank")


def page(df: DataFrame, order: list, number: int, size: int) -> DataFrame:
    """One page (numbered from 1) of ``df`` in ``order`` with position, total rows and total pages."""
    offset = (number - 1) * size
    rows = df.orderBy(*order).offset(offset).limit(size)
    rows = rows.withColumn("position", F.row_number().over(Window.orderBy(*order)) + F.lit(offset))
    total = df.agg(F.count(F.lit(1)).alias("total_rows"))
    total = total.withColumn("total_pages", F.greatest(F.lit(1), F.ceil(F.col("total_rows") / F.lit(size))).cast("long"))
    return one_row_join(rows, total)


def page_after(df: DataFrame, score: str, key: str, cursor: tuple, size: int) -> DataFrame:
    """The ``size`` rows strictly after a cursor (score, key) in (score desc, key asc) order.

    Rows after the cursor satisfy (score < s) or (score = s and key > k), a
    filter applied before the top-k. ``position`` is the rank in the full
    order: the rows up to the cursor are counted by one aggregate.
    """
    cs, ck = cursor
    order = [F.col(score).desc(), F.col(key)]
    after = (F.col(score) < F.lit(cs)) | ((F.col(score) == F.lit(cs)) & (F.col(key) > F.lit(ck)))
    rows = df.filter(after).orderBy(*order).limit(size)
    before = df.agg(F.count_if(~after).alias("_before"))
    rows = one_row_join(rows, before)
    rows = rows.withColumn("position", F.row_number().over(Window.orderBy(*order)) + F.col("_before")).drop("_before")
    return rows


def search_flagged(candidates: DataFrame, statuses, score_range, day_range, keyword: str) -> DataFrame:
    """AND of filters over flagged reviews: status, score range, first-flag day range and a keyword.

    ``candidates`` holds review_id, status, score, first_flagged_at, categories and text.
    """
    lo, hi = score_range
    d0, d1 = day_range
    kw = keyword.lower()
    text_hit = F.lower(text_or_empty("text")).contains(kw) | F.lower(F.col("review_id")).contains(kw) | F.exists(
        "categories", lambda c: F.lower(c).contains(kw)
    )
    day = F.to_date("first_flagged_at")
    cond = (
        F.col("status").isin(*statuses) & (F.col("score") >= lo) & (F.col("score") <= hi)
        & (day >= F.lit(dt.date.fromisoformat(d0))) & (day <= F.lit(dt.date.fromisoformat(d1))) & text_hit
    )
    return candidates.filter(cond).select("review_id", "status", "score", "first_flagged_at", "categories")


def moderation_queue(entries: DataFrame, k: int = 100, snippet: int = 100) -> DataFrame:
    """Top-k open entries by (score desc, last event desc, review_id asc) with a short snippet and rank."""
    order = [F.col("score").desc(), F.col("last_event").desc(), F.col("review_id")]
    top = entries.orderBy(*order).limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top.select("review_id", "score", "sources", "last_event", F.substring(text_or_empty("text"), 1, snippet).alias("snippet"), "rank")
