"""Shared preparation steps that almost every job starts with.

* ``current_reviews``: one row per review_id, the delivery with the greatest
  ``ingested_at``. Written as a hash aggregate with ``max_by`` so the map side
  pre-aggregates repeated deliveries before the shuffle on review_id.
* ``with_category``: the product's normalized category, by a left join on the
  normalized product ID.
* decision helpers: distinct events, flag rows and each review's latest status.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import norm_product, wtrim

REVIEW_COLUMNS = (
    "review_id", "product_id", "reviewer_id", "seller_id", "order_id", "rating", "title", "text", "ts",
    "verified", "helpful_votes", "total_votes", "ip", "device_id", "marketplace", "image_urls", "ingested_at",
)

KNOWN_STATUSES = ("flagged", "needs_investigation", "abusive", "legitimate", "removed")
SEVERITY_ORDER = ("LOW", "MEDIUM", "HIGH", "CRITICAL")


def current_reviews(reviews: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per review_id, the delivery with the greatest ingested_at.

    Only ``columns`` (plus the key) travel through the shuffle, so callers pass
    what they need. Deliveries tied on ingested_at are identical copies.
    """
    cols = [c for c in (columns or REVIEW_COLUMNS) if c not in ("review_id",)]
    if "ingested_at" not in cols:
        cols.append("ingested_at")
    # Deliveries are rarely repeated, so sorting them once after the shuffle beats a partial aggregation before it.
    latest = reviews.select("review_id", *cols).repartition("review_id").groupBy("review_id").agg(F.max_by(F.struct(*cols), F.col("ingested_at")).alias("_r"))
    return latest.select("review_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def normalize_products(df: DataFrame, col: str = "product_id") -> DataFrame:
    return df.withColumn(col, norm_product(col))


def product_dim(products: DataFrame, *extra: str) -> DataFrame:
    """Products keyed by normalized ID. The product table has one row per ID."""
    return products.select(norm_product("product_id").alias("product_id"), *extra)


def with_category(df: DataFrame, products: DataFrame, lower: bool = True, name: str = "category") -> DataFrame:
    """Add the product's category, trimmed (and lower-cased); blank or unmatched gives null."""
    cat = wtrim("category")
    if lower:
        cat = F.lower(cat)
    dim = products.select(norm_product("product_id").alias("_pid"), F.when(cat != "", cat).alias(name))
    out = df.join(dim, F.col("product_id") == F.col("_pid"), "left").drop("_pid")
    return out


def distinct_decisions(decisions: DataFrame) -> DataFrame:
    """Identical redeliveries of a moderation event count once (event_id identifies it)."""
    d = decisions.dropDuplicates(["event_id"])
    return (
        d.withColumn("action_n", F.lower(wtrim("action")))
        .withColumn("status_n", F.lower(wtrim("status")))
    )


def flag_events(decisions: DataFrame) -> DataFrame:
    """Flag rows: action flag; null category counts as other; flagged_at = ts."""
    d = distinct_decisions(decisions)
    return d.filter(F.col("action_n") == "flag").select(
        "event_id", "review_id", F.coalesce(F.col("category"), F.lit("other")).alias("category"),
        F.col("ts").alias("flagged_at"), "actor", "status_n",
    )


def latest_status(decisions: DataFrame, default: str | None = "new") -> DataFrame:
    """Each review's status from its latest decision with a known status, by (ts, event_id)."""
    d = distinct_decisions(decisions).filter(F.col("status_n").isin(*KNOWN_STATUSES))
    latest = d.groupBy("review_id").agg(F.max_by("status_n", F.struct("ts", "event_id")).alias("status"))
    return latest


def latest_decision_status(decisions: DataFrame) -> DataFrame:
    """Status of each review's latest decision by (ts, event_id), if that status is a known one."""
    d = distinct_decisions(decisions)
    latest = d.groupBy("review_id").agg(F.max_by("status_n", F.struct("ts", "event_id")).alias("status"))
    return latest.withColumn("status", F.when(F.col("status").isin(*KNOWN_STATUSES), F.col("status")).otherwise(F.lit("new")))


def severity_rank(c) -> F.Column:
    """Rank of a severity name (LOW=1 .. CRITICAL=4), case-insensitive; unknown gives null."""
    s = F.upper(wtrim(c))
    expr = None
    for i, name in enumerate(SEVERITY_ORDER, start=1):
        expr = F.when(s == name, F.lit(i)) if expr is None else expr.when(s == name, F.lit(i))
    return expr


def severity_name(rank) -> F.Column:
    expr = None
    for i, name in enumerate(SEVERITY_ORDER, start=1):
        expr = F.when(rank == i, F.lit(name)) if expr is None else expr.when(rank == i, F.lit(name))
    return expr


def row_order_window(*keys: str, desc: bool = False) -> Window:
    order = [F.col("ts").desc_nulls_last(), F.col("review_id").desc()] if desc else [F.col("ts").asc_nulls_last(), F.col("review_id")]
    return Window.partitionBy(*keys).orderBy(*order)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence, k: int, salts: int = 64) -> DataFrame:
    """The first ``k`` rows per group in ``order``, with a ``_rank`` column (1 = first).

    A hot group is first cut into ``salts`` slices by a hash of the whole row;
    each slice keeps its own first k, so the final ranking per group sees at
    most ``k * salts`` rows instead of the whole group.
    """
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(salts))
    pre = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
    pre = pre.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k).drop("_r1", "_salt")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return pre.withColumn("_rank", F.row_number().over(w2)).filter(F.col("_rank") <= k)


def one_row_join(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach a one-row statistics frame to every row (a broadcast hash join on a constant key)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(stats.withColumn("_one", F.lit(1))), "_one").drop("_one")
