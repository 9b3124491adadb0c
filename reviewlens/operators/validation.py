"""Cleansing and validation of review deliveries, bundles and abuse reports.

Checks are Column expressions collected into an ordered ``errors`` array with
``array_compact(array(when(...)))``, so every row is judged in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import blank_to_null, norm_product, sha256_hex

REPORT_REASONS = ("spam", "offensive", "fake", "irrelevant", "other")


def errors_of(*checks: tuple[Column, str]) -> Column:
    return F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for c, n in checks]))


def cleanse(df: DataFrame) -> DataFrame:
    """Cast, trim and default every delivery into canonical values, with the initial moderation state."""
    s = {c: blank_to_null(c) for c in ("review_id", "product_id", "reviewer_id", "seller_id", "order_id", "title", "text", "ip", "device_id", "marketplace")}
    pid = F.upper(s["product_id"])
    rid = F.coalesce(
        s["review_id"], sha256_hex(F.concat_ws("|", F.coalesce(pid, F.lit("")), F.coalesce(s["reviewer_id"], F.lit("")), F.coalesce(s["text"], F.lit(""))))
    )
    return df.select(
        rid.alias("review_id"), pid.alias("product_id"), s["reviewer_id"].alias("reviewer_id"),
        F.when(F.col("rating").between(1, 5), F.col("rating")).alias("rating"),
        s["title"].alias("title"), s["text"].alias("text"), "ts",
        F.coalesce("verified", F.lit(False)).alias("verified"),
        F.coalesce("helpful_votes", F.lit(0)).alias("helpful_votes"), F.coalesce("total_votes", F.lit(0)).alias("total_votes"),
        s["ip"].alias("ip"), s["device_id"].alias("device_id"),
        F.coalesce(F.upper(s["marketplace"]), F.lit("UNKNOWN")).alias("marketplace"),
        F.coalesce("image_urls", F.array().cast("array<string>")).alias("image_urls"),
        "ingested_at", F.lit("raw").alias("status"), F.lit(False).alias("is_flagged"),
    )


def review_errors(max_chars: int = 5000) -> Column:
    """Ordered failed checks of one delivery."""
    return errors_of(
        (blank_to_null("review_id").isNull(), "missing_review_id"),
        (blank_to_null("product_id").isNull(), "missing_product_id"),
        (blank_to_null("reviewer_id").isNull(), "missing_reviewer_id"),
        (~F.coalesce(F.col("rating").between(1, 5), F.lit(False)), "invalid_rating"),
        (F.col("ts").isNull(), "missing_ts"),
        (blank_to_null("text").isNull(), "empty_text"),
        (F.length("text") > max_chars, "text_too_long"),
    )


def validate(df: DataFrame) -> DataFrame:
    e = review_errors()
    return df.select("review_id", "ingested_at", e.alias("errors")).select(
        "review_id", "ingested_at", (F.size("errors") == 0).alias("is_valid"), "errors", F.try_element_at("errors", F.lit(1)).alias("first_error")
    )


def route_dead_letters(df: DataFrame) -> DataFrame:
    """Every delivery routed once: valid, or dead_letter with the first error and all errors."""
    e = review_errors()
    x = df.select("review_id", "ingested_at", e.alias("_e"))
    dead = F.size("_e") > 0
    return x.select(
        "review_id", "ingested_at", F.when(dead, "dead_letter").otherwise("valid").alias("route"),
        F.when(dead, F.col("_e")[0]).alias("error_type"), F.when(dead, F.array_join("_e", ", ")).alias("details"),
    )


def bundles(reviews: DataFrame, products: DataFrame, reviewers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Nested {product, reviewer, order, review} records, one per review."""
    r = reviews
    p = products.select(norm_product("product_id").alias("_pid"), F.col("name").alias("_pname"))
    a = reviewers.select(F.col("reviewer_id").alias("_aid"), F.col("name").alias("_aname"), F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss").alias("_acd"))
    o = purchases.filter(F.col("line_no") == 1).select(F.col("order_id").alias("_oid"), F.col("reviewer_id").alias("_orid"),
                                                        F.date_format("purchased_at", "yyyy-MM-dd'T'HH:mm:ss").alias("_od")).dropDuplicates(["_oid"])
    # Reviews without an order get a key of their own, as null keys would all meet in one task.
    order = F.coalesce("order_id", F.concat(F.lit("none for "), "review_id"))
    x = (
        r.join(p, norm_product("product_id") == F.col("_pid"), "left")
        .join(a, F.col("reviewer_id") == F.col("_aid"), "left")
        .join(o, order == F.col("_oid"), "left")
    )
    return x.select(
        F.struct(norm_product("product_id").alias("product_id"), F.col("_pname").alias("product_name")).alias("product"),
        F.struct(F.col("reviewer_id"), F.col("_aname").alias("reviewer_name"), F.col("_acd").alias("account_creation_date")).alias("reviewer"),
        F.when(F.col("order_id").isNotNull(), F.struct(F.col("order_id"), F.col("_orid").alias("reviewer_id"), F.col("_od").alias("order_date"))).alias("order"),
        F.struct("review_id", "product_id", "reviewer_id", F.col("text").alias("content"), "rating",
                 F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss").alias("review_date")).alias("review"),
    )


def _bad_date(c: Column) -> Column:
    return c.isNotNull() & F.try_to_timestamp(c).isNull()


def validate_bundles(b: DataFrame) -> DataFrame:
    """Ordered errors of each bundle; an order needs its reviewer; optional dates must parse."""
    def blank(c: Column) -> Column:
        return blank_to_null(c).isNull()

    e = errors_of(
        (blank(F.col("review.review_id")), "review_id_missing"),
        (blank(F.col("review.product_id")), "product_id_missing"),
        (blank(F.col("review.reviewer_id")), "reviewer_id_missing"),
        (blank(F.col("review.content")), "content_missing"),
        (~F.coalesce(F.col("review.rating").between(1, 5), F.lit(False)), "rating_invalid"),
        (F.col("review.review_date").isNull(), "review_date_missing"),
        (F.col("order").isNotNull() & F.col("order.reviewer_id").isNull(), "order_reviewer_missing"),
        (_bad_date(F.col("reviewer.account_creation_date")), "account_date_invalid"),
        (_bad_date(F.col("order.order_date")), "order_date_invalid"),
    )
    return b.select(F.col("review.review_id").alias("review_id"), e.alias("errors")).select(
        "review_id", (F.size("errors") == 0).alias("is_valid"), "errors"
    )


def split_entities(reviews: DataFrame) -> DataFrame:
    """Products, sellers, reviewers and orders from wide review rows; the last row wins per key."""
    r = reviews.withColumn("product_id", norm_product("product_id"))
    order = F.struct("ingested_at", "review_id")
    prod = r.groupBy("product_id").agg(
        F.max_by("seller_id", F.when(F.col("seller_id").isNotNull(), order)).alias("parent_id"), F.max("ingested_at").alias("last_seen")
    ).select(F.lit("product").alias("entity"), F.col("product_id").alias("entity_id"), "parent_id", "last_seen")
    sell = r.filter(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(F.max("ingested_at").alias("last_seen")).select(
        F.lit("seller").alias("entity"), F.col("seller_id").alias("entity_id"), F.lit(None).cast("string").alias("parent_id"), "last_seen"
    )
    rev = r.groupBy("reviewer_id").agg(F.max("ingested_at").alias("last_seen")).select(
        F.lit("reviewer").alias("entity"), F.col("reviewer_id").alias("entity_id"), F.lit(None).cast("string").alias("parent_id"), "last_seen"
    )
    orders = r.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max_by("reviewer_id", order).alias("parent_id"), F.max("ingested_at").alias("last_seen")
    ).select(F.lit("order").alias("entity"), F.col("order_id").alias("entity_id"), "parent_id", "last_seen")
    return prod.unionByName(sell).unionByName(rev).unionByName(orders)


def validate_reports(reports: DataFrame) -> DataFrame:
    """Abuse reports: ID format, reason, comment length; sanitized comments; NEW / LOW for valid ones."""
    r = reports.dropDuplicates(["report_id"])
    rid, reason, comment = F.col("review_id"), F.col("reason"), F.col("comment")
    e = errors_of(
        (rid.isNull() | (rid == ""), "review_id_missing"),
        (rid.isNotNull() & (rid != "") & ~rid.rlike(r"^[A-Za-z0-9_-]+\z"), "review_id_format"),
        (reason.isNull() | (reason == ""), "reason_missing"),
        (reason.isNotNull() & (reason != "") & ~reason.isin(*REPORT_REASONS), "reason_invalid"),
        (F.length(comment) > 500, "comment_too_long"),
    )
    clean = F.regexp_replace(F.regexp_replace(comment, "<", "&lt;"), ">", "&gt;")
    x = r.select("report_id", "review_id", "source", "ts", e.alias("errors"), clean.alias("comment_clean"))
    ok = F.size("errors") == 0
    return x.select(
        "report_id", ok.alias("is_valid"), "errors", "comment_clean", F.when(ok, "NEW").alias("status"), F.when(ok, "LOW").alias("priority"),
        "review_id", "source", "ts",
    )
