"""Aggregations over reviewers, products, sellers and origins (IP addresses, devices).

Snapshot detectors take an explicit ``as_of`` instant T instead of a wall clock;
reviews with a null ts or a ts after T are ignored by them. Shares are compared
by integer cross-multiplication so thresholds such as 0.9 or 80% are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import blank_to_null, norm_product, wtrim
from reviewlens.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, age_days, floor_div, micros, micros_of, ts_lit
from reviewlens.operators.prep import one_row_join, top_k_per_group, with_category
from reviewlens.operators.windows import trailing_counts

def valid_rating() -> Column:
    return F.col("rating").between(1, 5)


def as_of_reviews(reviews: DataFrame, as_of) -> DataFrame:
    """Reviews known at T: non-null ts not after T."""
    return reviews.filter(F.col("ts").isNotNull() & (F.col("ts") <= ts_lit(as_of)))


def since(as_of, days: float = 0, hours: float = 0, minutes: float = 0) -> Column:
    us = int(days * MICROS_PER_DAY + hours * MICROS_PER_HOUR + minutes * MICROS_PER_MINUTE)
    return F.timestamp_micros(F.lit(micros_of(as_of) - us))


def in_last(as_of, days: float = 0, hours: float = 0) -> Column:
    """ts in the closed range [T - span, T]."""
    return (F.col("ts") >= since(as_of, days=days, hours=hours)) & (F.col("ts") <= ts_lit(as_of))


def reasons_of(*pairs: tuple[Column, str]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in pairs]))


def reviewer_profiles(reviews: DataFrame, products: DataFrame, as_of) -> DataFrame:
    """Behavioral profile per reviewer: counts, ratings, span, category mix, breadth, recent activity."""
    r = as_of_reviews(reviews, as_of).withColumn("product_id", norm_product("product_id"))
    r = with_category(r, products)
    brands = products.select(norm_product("product_id").alias("_pid"), F.col("brand"))
    r = r.join(brands, F.col("product_id") == F.col("_pid"), "left").drop("_pid")
    main = r.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.coalesce(F.sum(F.when(valid_rating(), F.col("rating"))), F.lit(0)).cast("long").alias("rating_sum"),
        F.avg(F.when(valid_rating(), F.col("rating"))).alias("rating_mean"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.count_distinct("brand").alias("distinct_brands"),
        F.count_if(in_last(as_of, days=1)).alias("count_1d"),
        F.count_if(in_last(as_of, days=7)).alias("count_7d"),
        F.count_if(in_last(as_of, days=30)).alias("count_30d"),
    )
    cats = (
        r.filter(F.col("category").isNotNull())
        .groupBy("reviewer_id", "category").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("reviewer_id").agg(F.map_from_entries(F.collect_list(F.struct("category", "n"))).alias("category_counts"))
    )
    empty = F.create_map().cast("map<string,bigint>")
    out = main.join(cats, "reviewer_id", "left").withColumn("category_counts", F.coalesce("category_counts", empty))
    return out.select(
        "reviewer_id", "review_count", "rating_sum", "rating_mean", "first_ts", "last_ts", "category_counts",
        "distinct_products", "distinct_brands", "count_1d", "count_7d", "count_30d",
    )


def new_account_volume(reviews: DataFrame, reviewers: DataFrame, as_of) -> DataFrame:
    """Young accounts with many reviews, by three age and volume presets."""
    r = as_of_reviews(reviews, as_of)
    per = r.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("total_reviews"), F.count_if(in_last(as_of, hours=24)).alias("day_reviews")
    )
    acc = reviewers.select("reviewer_id", age_days("created_at", ts_lit(as_of)).alias("account_age_days"))
    x = acc.join(per, "reviewer_id")
    age, total, day = F.col("account_age_days"), F.col("total_reviews"), F.col("day_reviews")
    heavy = (age <= 14) & (total >= 20)
    many = (age <= 7) & (total > 5)
    daily = (age < 7) & (day > 5)
    reasons = reasons_of((heavy, "young_heavy"), (many, "young_many"), (daily, "young_daily"))
    score = F.when(F.coalesce(many, F.lit(False)) | F.coalesce(daily, F.lit(False)), F.lit(0.8))
    return x.select("reviewer_id", "account_age_days", "total_reviews", "day_reviews", reasons.alias("reasons"), score.alias("score")).filter(
        F.size("reasons") > 0
    )


def review_farming(reviews: DataFrame, products: DataFrame, as_of, n: int = 100, categories: int = 5) -> DataFrame:
    """Reviewers with >= n reviews or >= categories categories in the last 30 days."""
    r = as_of_reviews(reviews, as_of).filter(in_last(as_of, days=30)).withColumn("product_id", norm_product("product_id"))
    r = with_category(r, products)
    per = r.groupBy("reviewer_id").agg(F.count(F.lit(1)).alias("reviews_30d"), F.count_distinct("category").alias("categories_30d"))
    reasons = reasons_of((F.col("reviews_30d") >= n, "high_volume"), (F.col("categories_30d") >= categories, "many_categories"))
    return per.withColumn("reasons", reasons).filter(F.size("reasons") > 0)


def _dense_window_flags(r: DataFrame, k: int) -> DataFrame:
    """Reviewers with some ``k`` reviews within less than 24 hours (any ts span under a day)."""
    c = trailing_counts(r.select("review_id", "reviewer_id", "ts"), "reviewer_id", {"_n": MICROS_PER_DAY - 1})
    return c.groupBy("reviewer_id").agg((F.max("_n") >= k).alias("_dense"))


def suspicious_accounts(reviewers: DataFrame, reviews: DataFrame, products: DataFrame, as_of) -> DataFrame:
    """Every account's suspicion reasons and a Low / Medium / High confidence."""
    r = as_of_reviews(reviews, as_of).withColumn("product_id", norm_product("product_id"))
    r = with_category(r, products)
    per = r.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.bool_and(F.coalesce(F.col("rating") == 5, F.lit(False))).alias("_all5"),
        F.bool_and(F.coalesce(F.col("rating") == 1, F.lit(False))).alias("_all1"),
        F.count_distinct("category").alias("_cats"),
    )
    dense = _dense_window_flags(r, 5)
    acc = reviewers.select("reviewer_id", age_days("created_at", ts_lit(as_of)).alias("_age"))
    x = acc.join(per, "reviewer_id", "left").join(dense, "reviewer_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    new = F.col("_age") < 7
    reasons = reasons_of(
        (new, "new_account"),
        (new & F.coalesce(F.col("_dense"), F.lit(False)), "new_account_burst"),
        ((n >= 1) & F.col("_all5") & (F.col("_cats") >= 3), "five_star_spread"),
        ((n >= 2) & F.col("_all1"), "one_star_only"),
    )
    conf = F.when(F.size("reasons") == 0, "Low").when(F.size("reasons") == 1, "Medium").otherwise("High")
    return x.select("reviewer_id", reasons.alias("reasons")).withColumn("confidence", conf)


def daily_account_flags(reviews: DataFrame, as_of, per_day: int = 3, new_days: int = 30, min_reviews: int = 3) -> DataFrame:
    """Accounts with a busy calendar day, or new reviewers posting mostly five stars, with supporting IDs."""
    r = as_of_reviews(reviews, as_of).select("review_id", "reviewer_id", "ts", "rating").withColumn("_day", F.to_date("ts"))
    busy = r.groupBy("reviewer_id", "_day").agg(F.count(F.lit(1)).alias("_dn")).filter(F.col("_dn") >= per_day).select(
        "reviewer_id", "_day", F.lit(True).alias("_busy")
    )
    per = r.groupBy("reviewer_id").agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("rating") == 5).alias("_n5"), F.min("ts").alias("_first"))
    new5 = per.filter(
        (age_days("_first", ts_lit(as_of)) <= new_days) & (F.col("_n") >= min_reviews) & (F.col("_n5") * 10 >= F.col("_n") * 8)
    ).select("reviewer_id", F.lit(True).alias("_new5"))
    x = r.join(busy, ["reviewer_id", "_day"], "left").join(new5, "reviewer_id", "left")
    x = x.filter(F.col("_busy") | F.col("_new5"))
    out = x.groupBy("reviewer_id").agg(
        F.max(F.coalesce("_busy", F.lit(False))).alias("_b"),
        F.max(F.coalesce("_new5", F.lit(False))).alias("_f"),
        F.array_sort(F.collect_set("review_id")).alias("review_ids"),
    )
    return out.select("reviewer_id", reasons_of((F.col("_b"), "busy_day"), (F.col("_f"), "new_five_star")).alias("reasons"), "review_ids")


def rating_bias(reviews: DataFrame, products: DataFrame, min_reviews: int = 3) -> DataFrame:
    """Reviewers whose ratings are nearly all extreme, or whose reviews concentrate on one category."""
    r = reviews.withColumn("product_id", norm_product("product_id"))
    r = with_category(r, products).withColumn("category", F.coalesce("category", F.lit("unknown")))
    per_cat = r.groupBy("reviewer_id", "category").agg(
        F.count(F.lit(1)).alias("_c"), F.count_if(F.col("rating") == 1).alias("_c1"), F.count_if(F.col("rating") == 5).alias("_c5")
    )
    per = per_cat.groupBy("reviewer_id").agg(
        F.sum("_c").alias("_n"), F.sum("_c1").alias("_n1"), F.sum("_c5").alias("_n5"),
        F.min(F.struct((-F.col("_c")).alias("nc"), F.col("category").alias("cat"))).alias("_top"),
    ).filter(F.col("_n") >= min_reviews)
    n = F.col("_n").cast("double")
    ext = F.greatest(F.col("_n1"), F.col("_n5"))
    top_n = -F.col("_top.nc")
    extreme = ext * 10 > F.col("_n") * 9
    focus = top_n * 10 > F.col("_n") * 8
    reasons = reasons_of((extreme, "extreme_ratings"), (focus, "category_focus"))
    score = F.when(extreme, 0.9).when(focus, 0.6)
    out = per.select(
        "reviewer_id", (ext / n).alias("extreme_share"), F.col("_top.cat").alias("top_category"), (top_n / n).alias("top_share"),
        reasons.alias("reasons"), score.alias("score"),
    )
    return out.filter(F.size("reasons") > 0)


def reviewer_behavior_score(reviews: DataFrame, products: DataFrame, as_of) -> DataFrame:
    """Points per reviewer for burst posting, unverified share, narrow categories and extreme ratings."""
    r = as_of_reviews(reviews, as_of).withColumn("product_id", norm_product("product_id"))
    r = with_category(r, products)
    per = r.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(~F.coalesce(F.col("verified"), F.lit(False))).alias("_unv"),
        F.count_distinct("category").alias("_cats"),
        F.count_if(valid_rating()).alias("_v"),
        F.count_if(F.col("rating") == 1).alias("_c1"),
        F.count_if(F.col("rating") == 5).alias("_c5"),
    )
    dense = _dense_window_flags(r, 6)
    x = per.join(dense, "reviewer_id", "left")
    burst = F.coalesce(F.col("_dense"), F.lit(False))
    unverified = F.col("_unv") * 10 >= F.col("_n") * 7
    narrow = (F.col("_n") >= 3) & (F.col("_cats") < 3)
    extreme = (F.col("_v") > 0) & ((F.col("_c1") * 10 >= F.col("_v") * 9) | (F.col("_c5") * 10 >= F.col("_v") * 9))
    score = (
        F.when(burst, 20).otherwise(0) + F.when(unverified, 30).otherwise(0) + F.when(narrow, 15).otherwise(0) + F.when(extreme, 25).otherwise(0)
    )
    reasons = reasons_of((burst, "burst"), (unverified, "unverified"), (narrow, "narrow"), (extreme, "extreme"))
    return x.select("reviewer_id", score.cast("int").alias("score"), reasons.alias("reasons"))


def reviewer_outliers(reviews: DataFrame, as_of) -> DataFrame:
    """Outliers in 30-day volume, product concentration, or mean rating against all reviewers."""
    r = as_of_reviews(reviews, as_of).withColumn("product_id", norm_product("product_id"))
    per = r.groupBy("reviewer_id").agg(
        F.count_if(in_last(as_of, days=30)).alias("n30"),
        F.count_distinct(F.when(in_last(as_of, days=30), F.col("product_id"))).alias("p30"),
        F.avg(F.when(valid_rating(), F.col("rating"))).alias("_mean"),
    )
    stats = per.filter(F.col("_mean").isNotNull()).agg(F.avg("_mean").alias("_mu"), F.stddev_samp("_mean").alias("_sd"))
    x = one_row_join(per, stats)
    z = F.when(F.col("_sd") > 0, (F.col("_mean") - F.col("_mu")) / F.col("_sd"))
    high = F.col("n30") > 50
    narrow = (F.col("n30") > 20) & (F.col("p30") < 5)
    zf = F.coalesce(z > 3, F.lit(False))
    reasons = reasons_of((high, "high_volume"), (narrow, "narrow_volume"), (zf, "rating_z"))
    score = F.when(high, 0.4).otherwise(0.0) + F.when(narrow, 0.5).otherwise(0.0)
    return x.select("reviewer_id", "n30", "p30", z.alias("z"), reasons.alias("reasons"), score.alias("score")).filter(F.size("reasons") > 0)


def blocklist_entries(blocklist: DataFrame, as_of=None, at: Column | None = None) -> DataFrame:
    """Active entries with normalized type (IP, ACCOUNT, DOMAIN) and lower-cased trimmed value.

    Expiry is checked against ``as_of`` here, or later by the caller against a
    per-row time (``expires_at`` is kept).
    """
    t = F.upper(wtrim("entity_type"))
    kind = F.when(t.isin("IP", "IP_ADDRESS"), "IP").when(t.isin("ACCOUNT", "REVIEWER_ID"), "ACCOUNT").when(t == "DOMAIN", "DOMAIN")
    b = blocklist.select(
        kind.alias("entity_type"), F.lower(wtrim("value")).alias("value"), "severity", "reason", "active", "expires_at"
    ).filter(F.col("entity_type").isNotNull() & F.coalesce(F.col("active"), F.lit(True)))
    if as_of is not None:
        b = b.filter(F.col("expires_at").isNull() | (F.col("expires_at") > ts_lit(as_of)))
    return b


def longest_listings(entries: DataFrame, *columns: str) -> DataFrame:
    """One row per listed value and ``columns``: that of the entry which expires last (null: never).

    Feeds list a busy address again and again. Joined with its reviews, every
    entry would meet every review; so only the one that lasts longest is kept,
    which covers the times of the others.
    """
    last = F.when(F.count_if(F.col("expires_at").isNull()) == 0, F.max("expires_at"))
    return entries.groupBy("entity_type", "value", *columns).agg(last.alias("expires_at"))


def refresh_blocklist(blocklist: DataFrame, internal_feed: str = "internal") -> DataFrame:
    """Entries of partner feeds that the internal list lacks, one row per normalized (type, value).

    Types are normalized to IP, ACCOUNT or DOMAIN (others are unsupported and
    dropped); IP and domain values are lower-cased, account IDs upper-cased.
    Inactive or expired partner entries are still taken over. The anti-join
    and the grouping both shuffle on (entity_type, value).
    """
    t = F.upper(wtrim("entity_type"))
    kind = F.when(t.isin("IP", "IP_ADDRESS"), "IP").when(t.isin("ACCOUNT", "REVIEWER_ID"), "ACCOUNT").when(t == "DOMAIN", "DOMAIN")
    v = wtrim("value")
    value = F.when(kind == "ACCOUNT", F.upper(v)).otherwise(F.lower(v))
    norm = blocklist.select("feed", kind.alias("entity_type"), value.alias("value")).filter(F.col("entity_type").isNotNull())
    internal = norm.filter(F.col("feed") == internal_feed).select("entity_type", "value")
    partner = norm.filter(F.col("feed") != internal_feed)
    new = partner.join(internal, ["entity_type", "value"], "left_anti")
    out = new.groupBy("entity_type", "value").agg(F.sort_array(F.collect_set("feed")).alias("feeds"))
    return out.withColumn("status", F.lit("ACTIVE"))


def account_clusters(reviews: DataFrame, reviewers: DataFrame, blocklist: DataFrame, as_of, min_suspicious: int = 3) -> DataFrame:
    """Products whose reviewers of the last day are mostly brand-new or blocklisted accounts."""
    r = as_of_reviews(reviews, as_of).filter(in_last(as_of, hours=24)).select(norm_product("product_id").alias("product_id"), "reviewer_id").distinct()
    young = reviewers.filter(F.col("created_at") >= since(as_of, days=7)).select(F.col("reviewer_id").alias("_rid"), F.lit(True).alias("_young"))
    listed = (
        blocklist_entries(blocklist, as_of).filter(F.col("entity_type") == "ACCOUNT").select(F.col("value").alias("_acct"), F.lit(True).alias("_listed")).distinct()
    )
    x = r.join(young, F.col("reviewer_id") == F.col("_rid"), "left").join(listed, F.lower("reviewer_id") == F.col("_acct"), "left")
    x = x.withColumn("_susp", F.coalesce("_young", F.lit(False)) | F.coalesce("_listed", F.lit(False)))
    per = x.groupBy("product_id").agg(
        F.count_distinct("reviewer_id").alias("reviewers"),
        F.count_distinct(F.when(F.col("_susp"), F.col("reviewer_id"))).alias("suspicious"),
        F.array_sort(F.collect_set(F.when(F.col("_susp"), F.col("reviewer_id")))).alias("suspicious_ids"),
    )
    return per.filter((F.col("suspicious") > min_suspicious) & (F.col("suspicious") * 2 > F.col("reviewers")))


def ip_profiles(reviews: DataFrame, blocklist: DataFrame, as_of, max_accounts: int = 5) -> DataFrame:
    """IP addresses of the last day used by many accounts (high) or listed on the blocklist (critical)."""
    r = as_of_reviews(reviews, as_of).filter(in_last(as_of, hours=24)).withColumn("ip", blank_to_null("ip")).filter(F.col("ip").isNotNull())
    per = r.groupBy("ip").agg(F.count_distinct("reviewer_id").alias("accounts"), F.count(F.lit(1)).alias("reviews"))
    listed = blocklist_entries(blocklist, as_of).filter(F.col("entity_type") == "IP").select(F.col("value").alias("_v")).distinct()
    x = per.join(listed, F.lower("ip") == F.col("_v"), "left").withColumn("listed", F.col("_v").isNotNull())
    sev = F.when(F.col("listed"), "critical").when(F.col("accounts") > max_accounts, "high")
    return x.select("ip", "accounts", "reviews", "listed", sev.alias("severity")).filter(F.col("severity").isNotNull())


def reviewer_spike(reviews: DataFrame, as_of, min_week: int = 10, k: int = 3) -> DataFrame:
    """Reviewers whose last hour far exceeds their hourly average over the last week."""
    r = as_of_reviews(reviews, as_of)
    per = r.groupBy("reviewer_id").agg(
        F.count_if(in_last(as_of, hours=1)).alias("hour_count"),
        F.count_if(in_last(as_of, days=7)).alias("week_count"),
        F.max_by("review_id", F.struct("ts", "review_id")).alias("newest_review_id"),
    )
    return per.filter((F.col("week_count") >= min_week) & (F.col("hour_count") * 168 > F.col("week_count") * k))


def product_growth_spike(reviews: DataFrame, as_of) -> DataFrame:
    """All of the last day's reviews on products whose daily volume jumped against the previous week."""
    r = as_of_reviews(reviews, as_of).withColumn("product_id", norm_product("product_id"))
    cur = in_last(as_of, hours=24)
    base = (F.col("ts") >= since(as_of, days=8)) & (F.col("ts") < since(as_of, hours=24))
    per = r.groupBy("product_id").agg(F.count_if(cur).alias("current_count"), F.count_if(base).alias("baseline_count"))
    c, b = F.col("current_count"), F.col("baseline_count")
    spiking = per.filter(((b == 0) & (c > 50)) | ((b > 0) & (c - b >= 50) & (c - b >= b * 2)))
    return r.filter(cur).select("review_id", "product_id").join(spiking, "product_id").select("review_id", "product_id", "current_count", "baseline_count")


def product_rate_spike(reviews: DataFrame, start="2024-03-01 00:05:00", end="2024-05-31 00:00:00", step_minutes: int = 5,
                       day_hours: int = 24, k: int = 3) -> DataFrame:
    """Products whose last five minutes exceed k times the rate of their last day, on a 5-minute grid.

    Reviews fall into the grid step that ends after them; a step's day count is
    the sum of the step counts over the trailing day. Only steps holding
    reviews can spike, so only those are materialized.
    """
    step = step_minutes * MICROS_PER_MINUTE
    r = reviews.filter(F.col("ts").isNotNull()).select("review_id", norm_product("product_id").alias("product_id"), "ts")
    r = r.withColumn("_end_us", floor_div(micros("ts"), step) * F.lit(step) + F.lit(step))
    steps = r.groupBy("product_id", "_end_us").agg(F.count(F.lit(1)).alias("window_count"))
    w = Window.partitionBy("product_id").orderBy("_end_us").rangeBetween(-(day_hours * MICROS_PER_HOUR - step), 0)
    steps = steps.withColumn("day_count", F.sum("window_count").over(w))
    lo, hi = micros_of(start), micros_of(end)
    # c > k * b * step / day  <=>  c * day > k * b * step
    spikes = steps.filter(
        (F.col("_end_us") >= lo) & (F.col("_end_us") <= hi) & (F.col("day_count") > 0)
        & (F.col("window_count") * F.lit(day_hours * 60) > F.col("day_count") * F.lit(k * step_minutes))
    )
    ids = r.join(spikes.select("product_id", "_end_us"), ["product_id", "_end_us"]).groupBy("product_id", "_end_us").agg(
        F.array_sort(F.collect_list("review_id")).alias("review_ids")
    )
    out = spikes.join(ids, ["product_id", "_end_us"])
    return out.select("product_id", F.timestamp_micros("_end_us").alias("window_end"), "window_count", "day_count", "review_ids")


def new_product_volume(reviews: DataFrame, products: DataFrame, as_of, max_age: int = 60, n: int = 20, mean: float = 4.5) -> DataFrame:
    """Recently launched products that already have many reviews with a very high mean rating."""
    p = products.select(norm_product("product_id").alias("product_id"), "launched_at").filter(F.col("launched_at").isNotNull())
    p = p.filter(age_days("launched_at", ts_lit(as_of)).between(0, max_age))
    r = as_of_reviews(reviews, as_of).select(norm_product("product_id").alias("product_id"), "ts", "rating")
    x = r.join(p, "product_id").filter(F.col("ts") >= F.col("launched_at"))
    per = x.groupBy("product_id", "launched_at").agg(F.count(F.lit(1)).alias("review_count"), F.avg(F.when(valid_rating(), F.col("rating"))).alias("mean_rating"))
    return per.filter((F.col("review_count") >= n) & (F.col("mean_rating") >= mean))


def review_seller(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """The review's seller_id, else its product's seller."""
    dim = products.select(norm_product("product_id").alias("_pid"), F.col("seller_id").alias("_ps"))
    r = reviews.withColumn("product_id", norm_product("product_id"))
    return r.join(dim, F.col("product_id") == F.col("_pid"), "left").withColumn("seller", F.coalesce("seller_id", "_ps")).drop("_pid", "_ps")


def seller_risk(reviews: DataFrame, products: DataFrame, flagged_review_ids: DataFrame, suspicious_reviewers: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Seller score from flagged-review share, share by suspicious reviewers, and linked suspicious reviewers."""
    r = review_seller(reviews.filter(F.col("ts").isNotNull()), products).filter(F.col("seller").isNotNull())
    fl = flagged_review_ids.select("review_id").distinct().withColumn("_fl", F.lit(True))
    su = suspicious_reviewers.select("reviewer_id").distinct().withColumn("_su", F.lit(True))
    x = r.join(fl, "review_id", "left").join(su, "reviewer_id", "left")
    per = x.groupBy(F.col("seller").alias("seller_id")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(F.col("_fl")).alias("_f"),
        F.count_if(F.col("_su")).alias("_s"),
        F.count_distinct(F.when(F.col("_su"), F.col("reviewer_id"))).alias("suspicious_reviewers"),
    ).filter(F.col("review_count") >= min_reviews)
    n = F.col("review_count")
    score = (
        F.when(F.col("_f") * 10 >= n * 3, 40).otherwise(0) + F.when(F.col("_s") * 10 >= n * 2, 30).otherwise(0)
        + F.when(F.col("suspicious_reviewers") >= 3, 20).otherwise(0)
    )
    return per.select(
        "seller_id", "review_count", (F.col("_f") / n).alias("flagged_share"), (F.col("_s") / n).alias("suspicious_author_share"),
        "suspicious_reviewers", score.cast("int").alias("score"),
    )


def seller_affinity(reviews: DataFrame, products: DataFrame, n: int = 10, min_products: int = 3, mean: float = 4.0) -> DataFrame:
    """Reviewer and seller pairs where one reviewer repeatedly praises many products of the seller."""
    r = review_seller(reviews.filter(F.col("ts").isNotNull()), products).filter(F.col("seller").isNotNull())
    per = r.groupBy("reviewer_id", F.col("seller").alias("seller_id")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("product_id").alias("products"), F.avg(F.when(valid_rating(), F.col("rating"))).alias("mean_rating")
    )
    return per.filter((F.col("reviews") >= n) & (F.col("products") >= min_products) & (F.col("mean_rating") >= mean))


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Per product: counts of each star rating and their total."""
    r = reviews.select(norm_product("product_id").alias("product_id"), "rating")
    aggs = [F.count_if(F.col("rating") == i).alias(f"stars_{i}") for i in range(1, 6)]
    out = r.groupBy("product_id").agg(*aggs)
    return out.withColumn("total", sum((F.col(f"stars_{i}") for i in range(1, 6)), F.lit(0)).cast("long"))


def shared_origin(reviews: DataFrame, as_of, hours: float = 24, n: int = 5, evidence: int = 5) -> DataFrame:
    """IP addresses and devices with >= n reviews in the last day; newest review and the five newest as evidence."""
    r = as_of_reviews(reviews, as_of).filter(in_last(as_of, hours=hours))
    kinds = F.explode(F.array(
        F.struct(F.lit("ip").alias("key_kind"), blank_to_null("ip").alias("key_value")),
        F.struct(F.lit("device_id").alias("key_kind"), blank_to_null("device_id").alias("key_value")),
    ))
    x = r.select("review_id", "ts", kinds.alias("_k")).select("review_id", "ts", "_k.key_kind", "_k.key_value").filter(F.col("key_value").isNotNull())
    counts = x.groupBy("key_kind", "key_value").agg(F.count(F.lit(1)).alias("review_count")).filter(F.col("review_count") >= n)
    cand = x.join(counts.select("key_kind", "key_value"), ["key_kind", "key_value"], "left_semi")
    top = top_k_per_group(cand, ["key_kind", "key_value"], [F.col("ts").desc(), F.col("review_id").desc()], evidence)
    ev = top.groupBy("key_kind", "key_value").agg(F.sort_array(F.collect_list(F.struct("_rank", "review_id"))).alias("_ev"))
    ev = ev.select("key_kind", "key_value", F.transform("_ev", lambda s: s["review_id"]).alias("evidence"))
    out = counts.join(ev, ["key_kind", "key_value"])
    return out.select("key_kind", "key_value", "review_count", F.col("evidence")[0].alias("newest_review_id"), "evidence")
