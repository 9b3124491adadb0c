"""Jobs profiling and flagging reviewers, products, sellers and origins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import accounts as A
from reviewlens.operators.prep import current_reviews, flag_events
from reviewlens.plans import AS_OF
from reviewlens.session import job_store
from reviewlens.sources.keyed import KeyedTable, latest
from reviewlens.sources.tables import Tables


def reviewer_profiles(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return A.reviewer_profiles(current_reviews(t.reviews, ["product_id", "reviewer_id", "rating", "ts"]), t.products, as_of)


def new_account_volume(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return A.new_account_volume(current_reviews(t.reviews, ["reviewer_id", "ts"]), t.reviewers, as_of)


def review_farming(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return A.review_farming(current_reviews(t.reviews, ["product_id", "reviewer_id", "ts"]), t.products, as_of)


def suspicious_accounts(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return A.suspicious_accounts(t.reviewers, current_reviews(t.reviews, ["product_id", "reviewer_id", "rating", "ts"]), t.products, as_of)


def daily_account_flags(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return A.daily_account_flags(current_reviews(t.reviews, ["reviewer_id", "rating", "ts"]), as_of)


def rating_bias(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.rating_bias(current_reviews(t.reviews, ["product_id", "reviewer_id", "rating"]), t.products)


def reviewer_behavior_score(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    cur = current_reviews(t.reviews, ["product_id", "reviewer_id", "rating", "ts", "verified"])
    return A.reviewer_behavior_score(cur, t.products, as_of)


def reviewer_outliers(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return A.reviewer_outliers(current_reviews(t.reviews, ["product_id", "reviewer_id", "rating", "ts"]), as_of)


def account_clusters(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return A.account_clusters(current_reviews(t.reviews, ["product_id", "reviewer_id", "ts"]), t.reviewers, t.blocklist, as_of)


def ip_profiles(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return A.ip_profiles(current_reviews(t.reviews, ["reviewer_id", "ip", "ts"]), t.blocklist, as_of)


def reviewer_spike(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return A.reviewer_spike(current_reviews(t.reviews, ["reviewer_id", "ts"]), as_of)


def product_growth_spike(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return A.product_growth_spike(current_reviews(t.reviews, ["product_id", "ts"]), as_of)


def product_rate_spike(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.product_rate_spike(current_reviews(t.reviews, ["product_id", "ts"]))


def new_product_volume(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return A.new_product_volume(current_reviews(t.reviews, ["product_id", "rating", "ts"]), t.products, as_of)


def seller_risk(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    cur = current_reviews(t.reviews, ["product_id", "reviewer_id", "seller_id", "rating", "ts", "verified"])
    scores = A.reviewer_behavior_score(cur, t.products, as_of)
    suspicious = scores.filter("score > 0").select("reviewer_id")
    return A.seller_risk(cur, t.products, flag_events(t.decisions).select("review_id"), suspicious)


def seller_affinity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.seller_affinity(current_reviews(t.reviews, ["product_id", "reviewer_id", "seller_id", "rating", "ts"]), t.products)


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.rating_distribution(current_reviews(t.reviews, ["product_id", "rating"]))


def shared_origin_flags(spark: SparkSession, folder: str, as_of=AS_OF, rule: str = "shared_origin") -> DataFrame:
    """IP addresses and devices with five or more reviews in the last day.

    Each is one flag in the stored table of flags by kind, value and rule, where
    a later run updates it. Returns the flags of this run.
    """
    t = Tables(spark, folder)
    found = A.shared_origin(current_reviews(t.reviews, ["ip", "device_id", "ts"]), as_of)
    columns = [name for name in found.columns if name not in ("key_kind", "key_value")]
    table = KeyedTable(spark, job_store(spark, "shared_origin_flags", folder), ["key_kind", "key_value", "rule"], latest(*columns, "flagged_at"))
    table.merge(found.withColumn("rule", F.lit(rule)).withColumn("flagged_at", F.lit(as_of).cast("timestamp")))
    return table.newest().select(*found.columns)
