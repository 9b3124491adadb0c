"""Trailing-window detectors (per-review counts over closed time ranges).

Every detector here asks "how many reviews of this key fall in [t - W, t]?".
A plain ``Window.partitionBy(key)`` would put a hot key (one product can hold
a large share of all reviews) into a single task. Instead rows are split by
time bucket: each row is emitted once into its own bucket (as a target) and
once into the next bucket (as context). With buckets at least W wide, every
row of a target's window is present in the target's (key, bucket) partition,
so the work of a hot key spreads over as many tasks as it has buckets. Within
a bucket, counts are running totals rather than sliding frames, which Spark
would sum anew for every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import blank_to_null, norm_product
from reviewlens.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_div, micros


def bucketed(df: DataFrame, span_us: int, forward: bool = True, bucket_us: int | None = None) -> DataFrame:
    """Add ``_us``, ``_bk`` and ``_own``: each row once as target, once as context.

    ``forward`` copies rows into the next bucket (context for trailing windows);
    otherwise into the previous one (context for leading windows).
    """
    width = max(bucket_us or span_us, span_us, 1)
    us = micros("ts")
    b = floor_div(us, width)
    other = b + 1 if forward else b - 1
    return (
        df.withColumn("_us", us)
        .withColumn("_own_bk", b)
        .withColumn("_bk", F.explode(F.array(b, other)))
        .withColumn("_own", F.col("_bk") == F.col("_own_bk"))
        .drop("_own_bk")
    )


def trailing(keys: Sequence[str], span_us: int) -> Window:
    """Closed range frame [t - span, t] within a (key, bucket) partition.

    For rows that are few per span (such as one per minute): Spark sums a
    sliding frame anew for every row.
    """
    return Window.partitionBy(*keys, "_bk").orderBy("_us").rangeBetween(-span_us, 0)


def _valid_ts(df: DataFrame) -> DataFrame:
    return df.filter(F.col("ts").isNotNull())


def burst_members(reviews: DataFrame, hours: float = 2, n: int = 10) -> DataFrame:
    """Every review inside a window of a product that closes a burst.

    Per product, reviews are ordered by (ts, review_id). A review closes a burst
    when the reviews from the first one with ts >= its ts - W up to itself number
    at least ``n``. Each member takes its evidence from the first closing review
    whose window holds it; since window starts never decrease along the order,
    that is the nearest closing review at or after it, found with a running
    ``last(ignorenulls)`` in descending order.
    """
    span = int(hours * MICROS_PER_HOUR)
    base = _valid_ts(reviews).select("review_id", norm_product("product_id").alias("product_id"), "ts")

    x = bucketed(base, span)
    in_bucket = Window.partitionBy("product_id", "_bk")
    by_row = in_bucket.orderBy("_us", "review_id")
    # Each review leaves the window once the span has passed; the next review then is the oldest one in it.
    x = x.withColumn("_rn", F.row_number().over(by_row)).withColumn("_next", F.lead("_us").over(by_row))
    posted = F.struct(F.col("_us").alias("_at"), F.col("_own").alias("_review"), F.lit(0).alias("_left"), F.lit(None).cast("long").alias("_oldest"))
    left = F.struct((F.col("_us") + span + 1).alias("_at"), F.lit(False).alias("_review"), F.lit(1).alias("_left"), F.col("_next").alias("_oldest"))
    x = x.select("*", F.inline(F.array(posted, left))).filter(F.col("_at") < (F.col("_bk") + 1) * F.lit(max(span, 1)))
    so_far = in_bucket.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    x = (
        x.withColumn("_cnt", F.col("_rn") - F.sum("_left").over(so_far))
        .withColumn("_start", F.timestamp_micros(F.coalesce(F.max("_oldest").over(so_far), F.min("_us").over(so_far))))
        .filter("_review")
        .withColumn(
            "_closer",
            F.when(F.col("_cnt") >= n, F.struct(F.col("_us").alias("us"), F.col("ts").alias("end"),
                                                 F.col("_start").alias("start"), F.col("_cnt").alias("cnt"))),
        )
        .select("review_id", "product_id", "ts", "_closer")
    )

    y = bucketed(x, span, forward=False)
    down = (
        Window.partitionBy("product_id", "_bk")
        .orderBy(F.col("_us").desc(), F.col("review_id").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    y = y.withColumn("_near", F.last("_closer", ignorenulls=True).over(down)).filter("_own")
    y = y.filter(F.col("_near").isNotNull() & (F.col("_us") >= F.col("_near.us") - F.lit(span)))
    return y.select(
        "review_id", "product_id", "ts",
        F.col("_near.start").alias("burst_start"),
        F.col("_near.end").alias("burst_end"),
        F.col("_near.cnt").alias("burst_count"),
    )


def trailing_counts(reviews: DataFrame, key: str, spans: dict[str, int], distinct: dict[str, tuple[str | Column, int]] | None = None,
                    extra: dict[str, tuple[Column, int]] | None = None, strictly_before: bool = False) -> DataFrame:
    """Per review with a non-empty ``key`` value: counts over closed trailing windows.

    ``spans`` maps an output name to a window width in microseconds;
    ``distinct`` maps an output name to (column, width) for distinct counts;
    ``extra`` maps an output name to (0/1 Column, width) for conditional counts.
    With ``strictly_before``, other reviews at the very same time are left out:
    a window holds [t - width, t) and the review itself.

    A review adds to a count when it is posted and leaves it once its window
    has passed, so each count is a running total over these changes and a busy
    key costs no more per review than a quiet one. In a distinct count, a value
    already leaves at its next occurrence, which then stands for it.
    """
    distinct = distinct or {}
    extra = extra or {}
    widths = {**spans, **{name: width for name, (_, width) in {**distinct, **extra}.items()}}
    widest = max(*widths.values(), 1)
    df = _valid_ts(reviews).filter(F.col(key).isNotNull())
    for name, (c, _) in {**distinct, **extra}.items():
        df = df.withColumn(f"_v_{name}", F.col(c) if isinstance(c, str) else c)
    x = bucketed(df, widest).repartition(key, "_bk")  # one shuffle serves every window below

    posted = F.col("_us") + int(strictly_before)
    amounts = {name: F.lit(1) for name in spans} | {name: F.coalesce(f"_v_{name}", F.lit(0)) for name in extra}
    leaving: dict = {}
    for name in [*spans, *extra]:
        leaving.setdefault(widths[name], (F.col("_us") + widths[name] + 1, []))[1].append(name)
    for name in distinct:
        same = Window.partitionBy(key, "_bk", f"_v_{name}").orderBy("_us")
        x = x.withColumn(f"_next_{name}", F.lead("_us").over(same) + int(strictly_before))
        if strictly_before:
            last = F.max("_us").over(same.rangeBetween(Window.unboundedPreceding, -1))
            x = x.withColumn(f"_new_{name}", F.col(f"_v_{name}").isNotNull() & (F.coalesce(last < F.col("_us") - widths[name], F.lit(True))))
        amounts[name] = F.col(f"_v_{name}").isNotNull().cast("int")
        leaving[name] = (F.least(F.col("_us") + widths[name] + 1, f"_next_{name}"), [name])

    def change(at: Column, names: Sequence[str], sign: int, is_review: Column = F.lit(False)) -> Column:
        by = [(amounts[name] * sign if name in names else F.lit(0)).cast("long").alias(f"_d_{name}") for name in widths]
        return F.struct(at.alias("_at"), is_review.alias("_review"), *by)

    changes = [change(at, names, -1) for at, names in leaving.values()]
    if strictly_before:
        changes += [change(F.col("_us"), [], 1, F.col("_own")), change(posted, list(widths), 1)]
    else:
        changes.append(change(posted, list(widths), 1, F.col("_own")))
    x = x.select("*", F.inline(F.array(*changes))).filter(F.col("_at") < (F.col("_bk") + 1) * F.lit(widest))
    so_far = Window.partitionBy(key, "_bk").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {name: F.sum(f"_d_{name}").over(so_far) for name in widths}
    if strictly_before:  # the review itself
        own = {name: F.col(f"_new_{name}").cast("long") if name in distinct else amounts[name] for name in widths}
        totals = {name: total + own[name] for name, total in totals.items()}
    return x.select(*reviews.columns, "_review", *(total.cast("long").alias(name) for name, total in totals.items())).filter("_review").drop("_review")


def busiest_days(reviews: DataFrame, key: str, account: str, span_us: int) -> DataFrame:
    """Keys used by at least two accounts within ``span_us``, with the trailing window of most accounts.

    Of equal windows the earliest counts. ``day_end`` is its end, ``reviews``
    and ``reviewer_ids`` describe what lies in it.
    """
    counted = trailing_counts(reviews.select(key, account, "ts"), key, {"reviews": span_us}, distinct={"accounts": (account, span_us)})
    order = F.struct("accounts", (-micros("ts")).alias("earliest"))
    best = counted.groupBy(key).agg(F.max_by(F.struct("accounts", F.col("ts").alias("day_end"), "reviews"), order).alias("_b"))
    best = best.select(key, "_b.*").where("accounts > 1")
    inside = (micros("ts") <= micros("day_end")) & (micros("ts") >= micros("day_end") - span_us)
    ids = reviews.join(best.select(key, "day_end"), key).where(inside).groupBy(key).agg(F.array_sort(F.collect_set(account)).alias("reviewer_ids"))
    return best.join(ids, key).select(key, "accounts", "day_end", "reviews", "reviewer_ids")


def trailing_velocity(reviews: DataFrame, rules: list[dict]) -> DataFrame:
    """Apply trailing-count threshold rules to every review.

    Each rule is ``{rule_id, key, window_us, op, n, others}``. A review with a
    non-empty key value counts the reviews with that value in [t - W, t]; with
    ``others`` the review itself is not counted. Rules sharing a key share one
    shuffle and one sort.
    """
    base = _valid_ts(reviews).select(
        "review_id", "ts", norm_product("product_id").alias("product_id"), "reviewer_id", blank_to_null("ip").alias("ip")
    )
    outs = []
    by_key: dict[str, list[dict]] = {}
    for r in rules:
        by_key.setdefault(r["key"], []).append(r)
    for key, rs in sorted(by_key.items()):
        spans = {f"_c{i}": r["window_us"] for i, r in enumerate(rs)}
        counted = trailing_counts(base.select("review_id", "ts", key), key, spans)
        hits = []
        for i, r in enumerate(rs):
            cnt = F.col(f"_c{i}") - (F.lit(1) if r.get("others") else F.lit(0))
            fired = cnt > r["n"] if r["op"] == ">" else cnt >= r["n"]
            hits.append(F.when(fired, F.struct(F.lit(r["rule_id"]).alias("rule_id"), F.col(key).alias("key_value"), cnt.cast("long").alias("window_count"))))
        outs.append(counted.select("review_id", F.inline(F.array_compact(F.array(*hits)))))
    if not outs:
        return reviews.sparkSession.createDataFrame([], "review_id string, rule_id string, key_value string, window_count bigint")
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def polarity_bursts(reviews: DataFrame, short_hours: float = 1, long_hours: float = 24, n: int = 10, k: int = 3) -> DataFrame:
    """Reviews at which a product's positive or negative reviews of the last hour burst.

    s = that polarity's reviews in [t - short, t], l = in [t - long, t];
    a polarity bursts when s >= n and s > k * l * short / long.
    """
    short = int(short_hours * MICROS_PER_HOUR)
    long_ = int(long_hours * MICROS_PER_HOUR)
    base = _valid_ts(reviews).select("review_id", norm_product("product_id").alias("product_id"), "ts", "rating")
    pos = F.when(F.col("rating") >= 4, 1).otherwise(0)
    neg = F.when(F.col("rating") <= 2, 1).otherwise(0)
    c = trailing_counts(base, "product_id", {}, extra={"ps": (pos, short), "pl": (pos, long_), "ns": (neg, short), "nl": (neg, long_)})
    # s > k * l * short / long, compared exactly: s * long > k * l * short
    ratio_num, ratio_den = long_, k * short
    pb = (F.col("ps") >= n) & (F.col("ps") * F.lit(ratio_num) > F.col("pl") * F.lit(ratio_den))
    nb = (F.col("ns") >= n) & (F.col("ns") * F.lit(ratio_num) > F.col("nl") * F.lit(ratio_den))
    kind = F.when(pb & nb, "mixed").when(pb, "positive").when(nb, "negative")
    return c.filter(pb | nb).select(
        "review_id", "product_id", kind.alias("burst_type"),
        F.col("ps").alias("positive_hour"), F.col("ns").alias("negative_hour"),
    )


def new_account_activity(reviews: DataFrame, days: int = 7, n: int = 10, products: int = 5) -> DataFrame:
    """Reviews in a reviewer's first week with >= n reviews or >= products products within a day."""
    base = _valid_ts(reviews).select("review_id", "reviewer_id", norm_product("product_id").alias("product_id"), "ts")
    first = base.groupBy("reviewer_id").agg(F.min("ts").alias("_first"))
    c = trailing_counts(base, "reviewer_id", {"day_count": MICROS_PER_DAY}, distinct={"day_products": (F.col("product_id"), MICROS_PER_DAY)})
    c = c.join(first, "reviewer_id")
    young = (micros("ts") - micros("_first")) <= F.lit(days * MICROS_PER_DAY)
    return c.filter(young & ((F.col("day_count") >= n) | (F.col("day_products") >= products))).select(
        "review_id", "reviewer_id", "day_count", "day_products"
    )


def spam_accounts(reviews: DataFrame, products: DataFrame, hours: float = 72, n: int = 5, min_products: int = 3,
                  min_sellers: int = 2) -> DataFrame:
    """Reviews whose author posted >= n reviews over >= 3 products and >= 2 sellers in [t - 72 h, t) plus itself."""
    span = int(hours * MICROS_PER_HOUR)
    pdim = products.select(norm_product("product_id").alias("_pid"), F.col("seller_id").alias("_pseller"))
    base = (
        _valid_ts(reviews)
        .select("review_id", "reviewer_id", norm_product("product_id").alias("product_id"), "ts", "seller_id")
        .join(pdim, F.col("product_id") == F.col("_pid"), "left")
        .withColumn("seller", F.coalesce(F.col("seller_id"), F.col("_pseller")))
        .select("review_id", "reviewer_id", "product_id", "ts", "seller")
    )
    x = trailing_counts(
        base, "reviewer_id", {"window_reviews": span},
        distinct={"window_products": (F.col("product_id"), span), "window_sellers": (F.col("seller"), span)}, strictly_before=True,
    ).select("review_id", "reviewer_id", "window_reviews", "window_products", "window_sellers")
    return x.filter((F.col("window_reviews") >= n) & (F.col("window_products") >= min_products) & (F.col("window_sellers") >= min_sellers))


def ip_activity(reviews: DataFrame) -> DataFrame:
    """Reviews from IPs posting across many products (60 min) or many accounts (30 min)."""
    base = _valid_ts(reviews).select(
        "review_id", blank_to_null("ip").alias("ip"), norm_product("product_id").alias("product_id"), "reviewer_id", "ts"
    )
    hour, half = 60 * MICROS_PER_MINUTE, 30 * MICROS_PER_MINUTE
    c = trailing_counts(
        base, "ip", {"_n60": hour, "_n30": half},
        distinct={"_p60": (F.col("product_id"), hour), "_u30": (F.col("reviewer_id"), half)},
    )
    many_products = (F.col("_n60") > 5) & (F.col("_p60") >= 3)
    many_accounts = (F.col("_n30") > 10) & (F.col("_u30") > 5)
    reasons = F.array_compact(F.array(F.when(many_products, F.lit("many_products")), F.when(many_accounts, F.lit("many_accounts"))))
    return c.select("review_id", "ip", reasons.alias("reasons")).filter(F.size("reasons") > 0)


def rapid_new_account(reviews: DataFrame, reviewers: DataFrame, minutes: int = 60, n: int = 5, max_age_hours: float = 24) -> DataFrame:
    """Reviews by accounts under a day old with more than n reviews in [t - 60 min, t) plus itself."""
    span = minutes * MICROS_PER_MINUTE
    acc = reviewers.select("reviewer_id", "created_at").filter(F.col("created_at").isNotNull())
    base = _valid_ts(reviews).select("review_id", "reviewer_id", "ts")
    x = trailing_counts(base, "reviewer_id", {"hour_count": span}, strictly_before=True)
    x = x.join(acc, "reviewer_id")
    age = micros("ts") - micros("created_at")
    young = (age >= 0) & (age < F.lit(int(max_age_hours * MICROS_PER_HOUR)))
    return x.filter(young & (F.col("hour_count") > n)).select("review_id", "reviewer_id", "hour_count")


def rating_outliers(reviews: DataFrame, min_others: int = 5, k: int = 2) -> DataFrame:
    """Leave-one-out rating outliers, tested against the author's then the product's other ratings.

    Per key, n, sum and sum of squares are aggregated once (with map-side
    partial aggregation), joined back, and the row's own rating removed.
    The test abs(r - m) > k sd is evaluated exactly on integers:
    (n r - s)^2 (n - 1) > k^2 n (n q - s^2).
    """
    base = reviews.select("review_id", "reviewer_id", norm_product("product_id").alias("product_id"), "rating").filter(
        F.col("rating").between(1, 5)
    )

    def stats(key: str, p: str) -> DataFrame:
        r = F.col("rating").cast("long")
        return base.groupBy(key).agg(F.count(F.lit(1)).alias(f"{p}n"), F.sum(r).alias(f"{p}s"), F.sum(r * r).alias(f"{p}q"))

    x = base.join(stats("reviewer_id", "u"), "reviewer_id").join(stats("product_id", "p"), "product_id")
    r = F.col("rating").cast("long")

    def test(p: str):
        # Decimals: the products below exceed a long once a key has about a million ratings.
        n, s, q = (c.cast("decimal(38,0)") for c in (F.col(f"{p}n") - 1, F.col(f"{p}s") - r, F.col(f"{p}q") - r * r))
        var_num = n * q - s * s  # n(n-1) * sample variance
        fires = (n >= min_others) & (var_num > 0) & ((n * r - s) * (n * r - s) * (n - 1) > F.lit(k * k) * n * var_num)
        mean = s.cast("double") / n.cast("double")
        sd = F.sqrt(var_num.cast("double") / (n * (n - 1)).cast("double"))
        return fires, mean, sd

    uf, um, us = test("u")
    pf, pm, ps = test("p")
    out = x.select(
        "review_id", "rating",
        F.when(uf, "reviewer").when(pf, "product").alias("basis"),
        F.when(uf, um).when(pf, pm).alias("mean"),
        F.when(uf, us).when(pf, ps).alias("sd"),
    )
    return out.filter(F.col("basis").isNotNull()).select("review_id", "basis", "rating", "mean", "sd")


def hourly_buckets(reviews: DataFrame) -> DataFrame:
    """Per product and UTC hour with at least one review: count and rating totals."""
    base = _valid_ts(reviews).select(norm_product("product_id").alias("product_id"), "ts", "rating")
    valid = F.col("rating").between(1, 5)
    return base.groupBy("product_id", F.date_trunc("hour", "ts").alias("window_start")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(F.col("rating") >= 4).alias("positive_count"),
        F.count_if(F.col("rating") <= 2).alias("negative_count"),
        # An empty sum is 0; only the mean of no ratings is undefined (null).
        F.coalesce(F.sum(F.when(valid, F.col("rating"))), F.lit(0)).cast("long").alias("rating_sum"),
        F.avg(F.when(valid, F.col("rating"))).alias("rating_mean"),
    )


def volume_zscore(reviews: DataFrame, baseline_days: float = 7, min_points: int = 2, cut: float = 3.0, bucket_minutes: int = 60,
                  with_current: bool = False, sample: bool = False, min_count: int = 0) -> DataFrame:
    """Buckets of a product whose count is more than ``cut`` deviations above its mean over the last ``baseline_days``.

    The defaults compare each hour with the week before it. Other usual tests:
    ``baseline_days=1, min_points=24`` wants all 24 hours before to have
    reviews; ``baseline_days=1, min_points=5, bucket_minutes=15,
    with_current=True, sample=True, min_count=10`` compares quarters of an hour,
    the current one included, by the sample deviation.

    Buckets are few per product, so the baseline frame runs per product. Moments
    are integers and the test is exact: (k x - S)^2 > cut^2 (k Q - S^2) with
    k x > S, and for the sample deviation both sides times (k - 1) and k.
    """
    size = bucket_minutes * MICROS_PER_MINUTE
    start = F.timestamp_micros(floor_div(micros("ts"), size) * size)
    b = _valid_ts(reviews).groupBy(norm_product("product_id").alias("product_id"), start.alias("window_start")).agg(F.count("*").alias("review_count"))
    frame = (int(-baseline_days * MICROS_PER_DAY), 0 if with_current else -1)
    w = Window.partitionBy("product_id").orderBy(micros("window_start")).rangeBetween(*frame)
    x = (
        b.withColumn("_k", F.count(F.lit(1)).over(w))
        .withColumn("_s", F.sum("review_count").over(w))
        .withColumn("_q", F.sum(F.col("review_count") * F.col("review_count")).over(w))
        .filter((F.col("_k") >= min_points) & (F.col("review_count") >= min_count))
    )
    k, s, q, xv = F.col("_k"), F.col("_s"), F.col("_q"), F.col("review_count")
    var_num = k * q - s * s  # k^2 * population variance
    dev = k * xv - s
    cut2 = int(round(cut * cut)) if float(cut * cut).is_integer() else cut * cut
    above = dev * dev * (k - 1) > F.lit(cut2) * var_num * k if sample else dev * dev > F.lit(cut2) * var_num
    spike = F.when(var_num > 0, (dev > 0) & above).otherwise(dev > 0)
    mean = s.cast("double") / k.cast("double")
    sd = F.sqrt(var_num / (k * (k - 1))) if sample else F.sqrt(var_num.cast("double")) / k.cast("double")
    z = F.when(var_num > 0, (xv - mean) / sd).otherwise(F.lit(10.0))
    return x.filter(spike).select("product_id", "window_start", "review_count", mean.alias("baseline_mean"), sd.alias("baseline_sd"), z.alias("z"))


def rolling_velocity(reviews: DataFrame) -> DataFrame:
    """Per busy product hour: its count, the 24 h count ending with it, and the 168 h mean."""
    b = hourly_buckets(reviews).select("product_id", "window_start", F.col("review_count").alias("hour_count"))
    order = micros("window_start")
    day = Window.partitionBy("product_id").orderBy(order).rangeBetween(-23 * MICROS_PER_HOUR, 0)
    week = Window.partitionBy("product_id").orderBy(order).rangeBetween(-167 * MICROS_PER_HOUR, 0)
    return b.select(
        "product_id", "window_start", "hour_count",
        F.sum("hour_count").over(day).cast("long").alias("day_count"),
        (F.sum("hour_count").over(week) / F.lit(168.0)).alias("week_mean"),
    )
