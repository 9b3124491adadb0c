"""Joins of reviews with accounts, catalog, purchases, blocklists and each other.

Dimension tables are joined on normalized keys; Spark's adaptive execution
broadcasts them while they are small and falls back to sort-merge joins (with
skew splitting) when they are not, so no size is assumed here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import blank_to_null, norm_product, sha256_hex, text_or_empty, wtrim
from reviewlens.functions.time import age_days, ts_lit
from reviewlens.operators.accounts import as_of_reviews, blocklist_entries, in_last, longest_listings
from reviewlens.operators.content import link_list
from reviewlens.operators.prep import flag_events, severity_name, severity_rank, top_k_per_group


def enrich(reviews: DataFrame, reviewers: DataFrame, products: DataFrame) -> DataFrame:
    """Reviewer and product attributes, with account and product age at review time."""
    r = reviews.withColumn("product_id", norm_product("product_id"))
    acc = reviewers.select("reviewer_id", F.col("country").alias("reviewer_country"), "created_at")
    cat = wtrim("category")
    prod = products.select(
        norm_product("product_id").alias("_pid"), F.col("name").alias("product_name"),
        F.when(cat != "", cat).alias("_cat"), "brand", F.col("seller_id").alias("_pseller"), "launched_at",
    )
    x = r.join(acc, "reviewer_id", "left").join(prod, F.col("product_id") == F.col("_pid"), "left")
    return x.select(
        "review_id", "product_id", "reviewer_id", "ts", "rating", "reviewer_country",
        age_days("created_at", "ts").alias("account_age_days"),
        "product_name", F.coalesce("_cat", F.lit("UNKNOWN")).alias("category"), "brand",
        F.coalesce("seller_id", "_pseller").alias("seller_id"),
        age_days("launched_at", "ts").alias("product_age_days"),
    )


def link_hosts(text_col) -> F.Column:
    """Distinct lower-cased hosts of the text's links, a leading ``www.`` dropped."""
    hosts = F.transform(
        link_list(text_col),
        lambda l: F.regexp_replace(F.lower(F.regexp_extract(l, r"^(?i)(?:https?://)?([^/?#:\s]+)", 1)), r"^www\.", ""),
    )
    return F.array_distinct(F.filter(hosts, lambda h: h != ""))


def blocklist_matches(reviews: DataFrame, blocklist: DataFrame) -> DataFrame:
    """One row per review and matched blocklist entry (IP, account, or a linked domain).

    Each review is unpivoted to (type, value) pairs and equi-joined with the
    normalized entries; expiry is checked against the review's own ts.
    """
    pairs = F.array(
        F.struct(F.lit("IP").alias("t"), F.lower(blank_to_null("ip")).alias("v")),
        F.struct(F.lit("ACCOUNT").alias("t"), F.lower(wtrim("reviewer_id")).alias("v")),
    )
    doms = F.transform(link_hosts(F.col("text")), lambda h: F.struct(F.lit("DOMAIN").alias("t"), h.alias("v")))
    x = reviews.select("review_id", "ts", F.explode(F.concat(pairs, doms)).alias("k")).select(
        "review_id", "ts", F.col("k.t").alias("entity_type"), F.col("k.v").alias("value")
    ).filter(F.col("value").isNotNull() & (F.col("value") != ""))
    fraud = (F.col("entity_type") == "ACCOUNT") & (F.lower(wtrim("reason")) == "fraudulent account")
    b = blocklist_entries(blocklist).withColumn("_sev", severity_rank("severity")).withColumn("score", F.when(fraud, F.lit(0.95)))
    b = longest_listings(b, "_sev", "score")
    m = x.join(b, ["entity_type", "value"]).filter(F.col("expires_at").isNull() | (F.col("expires_at") > F.col("ts")))
    out = m.groupBy("review_id", "entity_type", "value").agg(F.max("_sev").alias("_sev"), F.max("score").alias("score"))
    return out.select("review_id", "entity_type", "value", severity_name(F.col("_sev")).alias("severity"), "score")


def without_purchase(reviews: DataFrame, purchases: DataFrame) -> DataFrame:
    """Reviews whose author never bought the reviewed product (at any date and quantity)."""
    r = reviews.withColumn("product_id", norm_product("product_id"))
    p = purchases.select("reviewer_id", norm_product("product_id").alias("product_id")).distinct()
    return r.join(p, ["reviewer_id", "product_id"], "left_anti").select("review_id", "reviewer_id", "product_id", "verified")


def new_account_no_orders(reviews: DataFrame, reviewers: DataFrame, as_of, max_age: int = 7) -> DataFrame:
    """Reviews of the last day by accounts at most a week old that never ordered."""
    r = as_of_reviews(reviews, as_of).filter(in_last(as_of, hours=24)).select("review_id", "reviewer_id")
    acc = reviewers.select("reviewer_id", age_days("created_at", ts_lit(as_of)).alias("account_age_days"), "total_orders")
    acc = acc.filter((F.col("account_age_days") <= max_age) & (F.col("total_orders") <= 0))
    return r.join(acc, "reviewer_id").select("review_id", "reviewer_id", "account_age_days", "total_orders")


def flag_details(decisions: DataFrame, reviews: DataFrame, products: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Expand review flags to their review and product flags to the product's later reviews."""
    r = reviews.withColumn("product_id", norm_product("product_id")).select("review_id", "product_id", "reviewer_id", "rating", "ts")
    fl = flag_events(decisions).groupBy("review_id").agg(F.min("flagged_at").alias("flagged_at"))
    rf = fl.join(r, "review_id")
    pf = rf.groupBy("product_id").agg(F.min("flagged_at").alias("flagged_at"))
    review_rows = rf.select(F.lit("review").alias("flag_kind"), F.col("review_id").alias("entity_id"), "review_id", "flagged_at",
                            "product_id", "reviewer_id", "rating", "ts")
    product_rows = pf.join(r, "product_id").filter(F.col("ts") >= F.col("flagged_at")).select(
        F.lit("product").alias("flag_kind"), F.col("product_id").alias("entity_id"), "review_id", "flagged_at",
        "product_id", "reviewer_id", "rating", "ts",
    )
    rows = review_rows.unionByName(product_rows)
    pn = products.select(norm_product("product_id").alias("_pid"), F.col("name").alias("product_name"))
    rn = reviewers.select(F.col("reviewer_id").alias("_rid"), F.col("name").alias("reviewer_name"))
    out = rows.join(pn, F.col("product_id") == F.col("_pid"), "left").join(rn, F.col("reviewer_id") == F.col("_rid"), "left")
    return out.select("flag_kind", "entity_id", "review_id", "flagged_at", "product_id", "product_name", "reviewer_id", "reviewer_name", "rating", "ts")


def review_evidence(reviews: DataFrame, snippets: int = 3, snippet_len: int = 50) -> DataFrame:
    """Per review: the author's IPs, other reviews with recent snippets, and author and product mean ratings.

    The author's most recent ``snippets + 1`` reviews are kept by a salted
    top-k, so a prolific author never gathers all reviews in one place; each
    review then drops itself from that short list.
    """
    r = reviews.withColumn("product_id", norm_product("product_id"))
    valid = F.col("rating").between(1, 5)
    per_author = r.groupBy("reviewer_id").agg(
        F.array_sort(F.collect_set(blank_to_null("ip"))).alias("author_ips"),
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.when(valid, F.col("rating"))).alias("author_mean_rating"),
    )
    per_product = r.groupBy("product_id").agg(F.avg(F.when(valid, F.col("rating"))).alias("product_mean_rating"))
    recent = top_k_per_group(
        r.select("reviewer_id", "review_id", "ts", F.substring(text_or_empty("text"), 1, snippet_len).alias("snip")),
        ["reviewer_id"], [F.col("ts").desc_nulls_last(), F.col("review_id").desc()], snippets + 1,
    )
    recent = recent.groupBy("reviewer_id").agg(F.sort_array(F.collect_list(F.struct("_rank", "review_id", "snip"))).alias("_recent"))
    x = r.select("review_id", "reviewer_id", "product_id").join(per_author, "reviewer_id").join(per_product, "product_id").join(recent, "reviewer_id")
    others = F.filter("_recent", lambda s: s["review_id"] != F.col("review_id"))
    return x.select(
        "review_id", "author_ips", (F.col("_n") - 1).alias("other_reviews"),
        F.transform(F.slice(others, 1, snippets), lambda s: s["snip"]).alias("snippets"),
        "author_mean_rating", "product_mean_rating",
    )


def duplicate_key(kind: str = "trim_lower") -> Column:
    """The text a review is compared by.

    ``trim_lower``: the text trimmed of white space and lower-cased;
    ``raw``: the text exactly as written;
    ``alnum``: text and title (the non-blank ones, text first) lower-cased,
    reduced to letters, digits and single spaces.
    """
    if kind == "trim_lower":
        return F.lower(wtrim("text"))
    if kind == "raw":
        return F.col("text")
    if kind == "alnum":
        parts = F.concat_ws(" ", blank_to_null("text"), blank_to_null("title"))
        norm = F.regexp_replace(F.lower(parts), r"(?U)[^\p{L}\p{Nd}\s]", "")
        return F.array_join(F.filter(F.split(norm, r"(?U)\s+"), lambda p: p != ""), " ")
    raise ValueError(f"unknown duplicate key {kind!r}")


def exact_duplicates(reviews: DataFrame, key: str = "trim_lower", scope: str = "different_reviewer", min_size: int = 2,
                     min_length: int = 0, as_of=None, hours: float | None = None) -> DataFrame:
    """Reviews whose comparison key (see ``duplicate_key``) is shared within a group that qualifies.

    ``scope`` decides what a group needs besides ``min_size`` reviews:
    ``different_reviewer`` a second reviewer, ``different_product`` a second
    product, ``any`` nothing more. Empty keys and keys shorter than ``min_length`` never
    match; with ``as_of`` and ``hours`` only reviews with ts in
    [as_of - hours, as_of] take part. The defaults flag a text written again
    by a different reviewer. Groups are counted with a partial aggregation on
    the key's SHA-256, so no text is shuffled, and one copied many times is
    summed up before the shuffle.
    """
    r = reviews.withColumn("_key", duplicate_key(key)).filter(F.col("_key").isNotNull() & (F.col("_key") != ""))
    if min_length:
        r = r.filter(F.length("_key") >= min_length)
    if as_of is not None and hours is not None:
        end = ts_lit(as_of)
        r = r.filter((F.col("ts") <= end) & (F.col("ts") >= end - F.expr(f"INTERVAL {int(hours * 3600)} SECONDS")))
    r = r.withColumn("_key", sha256_hex(F.col("_key")))
    order = F.struct(F.col("ts").isNull().alias("nul"), F.col("ts"), F.col("review_id"))
    groups = r.groupBy("_key").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.count_distinct("reviewer_id").alias("group_reviewers"),
        F.count_distinct(norm_product("product_id")).alias("_products"),
        F.min_by("review_id", order).alias("first_review_id"),
    ).filter(F.col("group_size") >= min_size)
    spread = {
        "different_reviewer": F.col("group_reviewers") > 1, "different_product": F.col("_products") > 1, "any": F.lit(True),
    }[scope]
    groups = groups.filter(spread)
    return r.select("review_id", "_key").join(groups, "_key").select("review_id", "group_size", "group_reviewers", "first_review_id")

