"""Figures that are refreshed from time to time: metrics per reviewer, ratings per product, and accounts back after a silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import norm_product
from reviewlens.functions.time import MICROS_PER_HOUR, micros, ts_lit

EXCLUDED = ("abusive", "removed")


def _rated(column: str = "rating"):
    return F.when(F.col(column).between(1, 5), F.col(column))


def reviewer_metrics(reviews: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Volume, variety, pace and kindness of every reviewer active in the last ``days`` before ``as_of``.

    The mean time between consecutive reviews is the whole time span over the
    number of gaps. Ratings are compared with the product's average over all
    reviews up to ``as_of``; a positive value is kinder than others.
    """
    rows = reviews.where(F.col("ts") <= ts_lit(as_of)).select("reviewer_id", norm_product("product_id").alias("product_id"), _rated().alias("rating"), "ts")
    averages = rows.groupBy("product_id").agg(F.avg("rating").alias("average"))
    recent = rows.where(F.col("ts") >= ts_lit(as_of) - F.expr(f"INTERVAL {days} DAYS")).join(averages, "product_id", "left")
    span = (micros(F.max("ts")) - micros(F.min("ts"))) / MICROS_PER_HOUR
    return recent.groupBy("reviewer_id").agg(
        F.count("*").alias(f"review_frequency_{days}d"), F.count_distinct("product_id").alias(f"product_diversity_{days}d"),
        F.when(F.count("*") > 1, span / (F.count("*") - 1)).alias("review_velocity_avg_hours"),
        F.avg(F.col("rating") - F.col("average")).alias(f"avg_rating_deviation_{days}d"),
    )


def product_ratings(reviews: DataFrame, products: DataFrame, statuses: DataFrame) -> DataFrame:
    """Rating and review count per product without the reviews that analysts found abusive or removed.

    ``statuses`` has the current status per review_id. Products without reviews
    have zeros; reviews of unlisted products are left out.
    """
    bad = statuses.where(F.col("status").isin(*EXCLUDED)).select("review_id", F.lit(True).alias("_bad"))
    rows = reviews.select("review_id", norm_product("product_id").alias("_key"), _rated().alias("rating")).join(bad, "review_id", "left")
    out = F.coalesce("_bad", F.lit(False))
    found = rows.groupBy("_key").agg(
        F.count_if(~out).alias("total_reviews"), F.avg(F.when(~out, F.col("rating"))).alias("average_rating"),
        F.count_if(out).alias("excluded_reviews"), F.avg("rating").alias("unfiltered_rating"),
    )
    names = [name for name in found.columns if name != "_key"]
    listed = products.select("product_id", norm_product("product_id").alias("_key")).join(found, "_key", "left")
    return listed.select("product_id", *(F.coalesce(name, F.lit(0)).alias(name) for name in names))


def hijacked_accounts(reviews: DataFrame, silent_days: int = 30, hours: int = 24, n: int = 5) -> DataFrame:
    """Accounts that were silent for ``silent_days`` and came back with ``n`` or more reviews within ``hours``.

    One row per return, with the products of the burst and the addresses and
    devices that the account never used before. The first review after a silence
    is the first of its day, so silences are looked for among days and not among
    reviews, and the busiest account costs no more than its days. Times on
    1970-01-01 are failed parses and left out.
    """
    rows = reviews.where(F.to_date("ts") != F.lit("1970-01-01").cast("date")).select(
        "reviewer_id", norm_product("product_id").alias("product_id"), "ts", blank_free("ip").alias("ip"), blank_free("device_id").alias("device_id")
    )
    days = rows.groupBy("reviewer_id", F.to_date("ts").alias("day")).agg(F.min("ts").alias("returned_at"), F.max("ts").alias("last"))
    days = days.withColumn("silent_since", F.lag("last").over(Window.partitionBy("reviewer_id").orderBy("day")))
    returns = days.where(F.col("silent_since") < F.col("returned_at") - F.expr(f"INTERVAL {silent_days} DAYS")).select("reviewer_id", "returned_at", "silent_since")
    burst = rows.join(returns, "reviewer_id").where(F.col("ts").between(F.col("returned_at"), F.col("returned_at") + F.expr(f"INTERVAL {hours} HOURS")))
    known = rows.join(returns.select("reviewer_id").distinct(), "reviewer_id", "left_semi")
    for name in ("ip", "device_id"):
        first = known.where(F.col(name).isNotNull()).groupBy("reviewer_id", name).agg(F.min("ts").alias(f"{name}_since"))
        burst = burst.join(first, ["reviewer_id", name], "left")
    new = lambda name: F.count_distinct(F.when(F.col(f"{name}_since") >= F.col("returned_at"), F.col(name)))
    return burst.groupBy("reviewer_id", "returned_at", "silent_since").agg(
        F.count("*").alias("burst_reviews"), F.count_distinct("product_id").alias("burst_products"),
        new("ip").alias("new_ips"), new("device_id").alias("new_devices"),
    ).where(F.col("burst_reviews") >= n)


def blank_free(column: str):
    """The value as it is; null if it is empty."""
    return F.when(F.col(column) != "", F.col(column))
