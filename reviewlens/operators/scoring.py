"""Rule evaluation and scoring.

A rule table row names a detector type and its parameters. ``rule_flags``
turns every enabled rule of a known type into (review_id, rule_id) rows;
unknown types are skipped with a warning. Rules about single reviews become
conditions of one projection; velocity rules share their windows; the others
call their detector.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.arrays import let
from reviewlens.functions.lexicon import active_terms
from reviewlens.functions.text import blank_to_null, norm_product, sha256_hex, term_counts, text_or_empty, tokens, words, wtrim
from reviewlens.functions.time import MICROS_PER_HOUR, age_days, duration_micros, micros, ts_lit
from reviewlens.operators import accounts as A
from reviewlens.operators import content as C
from reviewlens.operators import joins as J
from reviewlens.operators import windows as W
from reviewlens.operators.prep import severity_name, severity_rank

log = logging.getLogger(__name__)


@dataclass
class RuleContext:
    """Inputs the detectors draw on: current reviews plus the dimension and lexicon tables."""

    reviews: DataFrame
    lexicon: DataFrame
    reviewers: DataFrame | None = None
    products: DataFrame | None = None
    blocklist: DataFrame | None = None
    as_of: str | None = None
    custom: dict[str, Callable[[dict], Column]] = field(default_factory=dict)
    _terms: dict = field(default_factory=dict)

    def terms(self, categories: Sequence[str] | None) -> list[str]:
        """Active lexicon terms of some categories, read once per context."""
        k = tuple(categories) if categories is not None else None
        if k not in self._terms:
            self._terms[k] = active_terms(self.lexicon, categories)
        return self._terms[k]


KEYWORD_MODES = ("word", "substring", "padded", "regex")


def _keywords(ctx: RuleContext, p: dict) -> Column:
    """Terms of the rule itself or of the lexicon: any, all, ``n`` distinct ones or ``n`` occurrences, in one or more columns."""
    mode, require, n, exact = p.get("mode", "substring"), p.get("require", "any"), int(p.get("n", 1)), bool(p.get("match_case"))
    if mode not in KEYWORD_MODES:
        raise ValueError(f"unknown keyword mode {mode!r}; use one of {', '.join(KEYWORD_MODES)}")
    terms = p["terms"] if "terms" in p else ctx.terms([p["category"]] if p.get("category") else None)
    if not exact:
        terms = [f"(?iu){term}" if mode == "regex" else term.lower() for term in terms]
    terms = list(dict.fromkeys(terms))
    as_is = exact or mode == "regex"
    found = F.concat(*(term_counts(text_or_empty(c) if as_is else F.lower(text_or_empty(c)), terms, mode) for c in p.get("cols", ["text"])))

    def enough(found: Column) -> Column:
        distinct = F.size(F.array_distinct(F.transform(found, lambda h: h["term"])))
        return {"any": distinct >= 1, "all": distinct == max(len(terms), 1), "distinct": distinct >= n, "count": C.total_count(found) >= n}[require]

    return let(found, enough)


def _stuffed(ctx: RuleContext, p: dict) -> Column:
    """Spam terms above the rule's limits, or above one of the usual ones that ``share`` names."""
    if "share" in p:
        return C.keyword_share(ctx.terms(["spam"]), p["share"])
    count = C.total_count(term_counts(F.lower(text_or_empty("text")), ctx.terms(["spam"])))
    hits, density = int(p.get("hits", 5)), float(p.get("density", 0.15))
    possible = (lambda n: n > 0) if min(hits, density) > 0 else (lambda n: F.lit(True))
    # Words are counted only where a term was found.
    return let(count, lambda n: possible(n) & let(F.size(words("text")), lambda total: C.stuffed(n, total, hits, density)))


def _linked(ctx: RuleContext, p: dict) -> Column:
    """At least ``min_links`` links (only http(s) ones when ``scheme_only``)."""
    links = C.link_list(F.col("text"))
    if p.get("scheme_only"):
        links = F.filter(links, lambda s: F.lower(s).rlike("^https?://"))
    return F.size(links) >= int(p.get("min_links", 1))


def _extreme(ctx: RuleContext, p: dict) -> Column:
    counts = C.sentiment_counts(tokens("text"), C.single_tokens(ctx.terms(["positive"])), C.single_tokens(ctx.terms(["negative"])))
    share = lambda c: F.when(c["p"] + c["n"] > 0, F.abs((c["p"] - c["n"]) / (c["p"] + c["n"])))
    return let(counts, share) >= float(p.get("cut", 0.7))


# Rules that look at one review at a time, as conditions over its columns. They are all evaluated in one scan.
CONDITIONS: dict[str, Callable[[RuleContext, dict], Column]] = {
    "match_keywords": _keywords,
    "contact_spam": lambda ctx, p: C.contact_hit(ctx.terms(["spam"]))[0].isNotNull(),
    "external_links": _linked,
    "low_entropy": lambda ctx, p: C.character_entropy() < float(p.get("bits", 3.0)),
    "keyword_density": _stuffed,
    "repeated_words": lambda ctx, p: C.repeated_word(int(p.get("n", 3))).isNotNull(),
    "repeated_phrases": lambda ctx, p: C.repeated_phrase(int(p.get("lo", 3)), int(p.get("n", 2))).isNotNull(),
    "style_anomalies": lambda ctx, p: F.size(C.style_flags()) > 0,
    "rating_text_mismatch": lambda ctx, p: C.mismatch()[1] > 0,
    "extreme_sentiment": _extreme,
}


def _velocity(ctx: RuleContext, rules: list[dict]) -> DataFrame:
    limits = [
        {"rule_id": r["rule_id"], "key": p["key"], "window_us": duration_micros(str(p["window"])), "op": p.get("op", ">"), "n": int(p["n"]),
         "others": bool(p.get("others", False))} for r in rules for p in [r["params"]]
    ]
    return W.trailing_velocity(ctx.reviews, limits)


def _matched_conditions(ctx: RuleContext, rules: list[dict]) -> DataFrame:
    found = apply_conditions(ctx.reviews, ctx.reviewers, ctx.products, [{**r, "name": r["rule_id"]} for r in rules])
    return found.select("review_id", F.explode("matched_rules").alias("rule_id"))


# Rule types whose rules share their work: from all rules of the type to (review_id, rule_id).
SHARED: dict[str, Callable[[RuleContext, list[dict]], DataFrame]] = {"trailing_velocity": _velocity, "conditions": _matched_conditions}

# The other types: from the parameters of one rule to rows with a review_id.
DETECTORS: dict[str, Callable[[RuleContext, dict], DataFrame]] = {
    "burst_members": lambda ctx, p: W.burst_members(ctx.reviews, float(p.get("hours", 2)), int(p.get("n", 10))),
    "shared_origin": lambda ctx, p: _shared_origin_reviews(ctx, p),
    "new_account_volume": lambda ctx, p: _new_account_reviews(ctx, p),
    "exact_duplicates": lambda ctx, p: J.exact_duplicates(
        ctx.reviews, p.get("normalize", "trim_lower"), p.get("scope", "different_reviewer"), int(p.get("min_size", 2)),
        int(p.get("min_length", 0)), ctx.as_of if p.get("hours") else None, float(p["hours"]) if p.get("hours") else None,
    ),
    "match_blocklist": lambda ctx, p: J.blocklist_matches(ctx.reviews, ctx.blocklist),
}


def _shared_origin_reviews(ctx: RuleContext, p: dict) -> DataFrame:
    """Reviews of the window from an origin (IP or device) with at least n reviews in it."""
    key, hours, n = p.get("key", "ip"), float(p.get("hours", 24)), int(p.get("n", 5))
    r = A.as_of_reviews(ctx.reviews, ctx.as_of).filter(A.in_last(ctx.as_of, hours=hours)).withColumn("_k", blank_to_null(key))
    hot = r.filter(F.col("_k").isNotNull()).groupBy("_k").count().filter(F.col("count") >= n).select("_k")
    return r.join(hot, "_k", "left_semi").select("review_id")


def _new_account_reviews(ctx: RuleContext, p: dict) -> DataFrame:
    """Reviews of age <= recent_days by accounts of age <= max_age_days that have >= n such reviews."""
    max_age, n, recent = int(p.get("max_age_days", 15)), int(p.get("n", 3)), int(p.get("recent_days", 7))
    r = A.as_of_reviews(ctx.reviews, ctx.as_of).filter(age_days("ts", ts_lit(ctx.as_of)) <= recent)
    acc = ctx.reviewers.filter(age_days("created_at", ts_lit(ctx.as_of)) <= max_age).select("reviewer_id")
    r = r.join(acc, "reviewer_id", "left_semi")
    many = r.groupBy("reviewer_id").count().filter(F.col("count") >= n).select("reviewer_id")
    return r.join(many, "reviewer_id", "left_semi").select("review_id")


def enabled_rules(rules: DataFrame, rule_ids: Sequence[str] | None = None) -> list[dict]:
    """Enabled rules, parsed on the driver (the rule table is a small configuration table)."""
    df = rules.filter(F.col("enabled") == F.lit(True))
    if rule_ids is not None:
        df = df.filter(F.col("rule_id").isin(list(rule_ids)))
    out = []
    for r in sorted(df.collect(), key=lambda r: r["rule_id"]):
        d = r.asDict()
        d["params"] = json.loads(d.get("params") or "{}")
        out.append(d)
    return out


def _callers_hit(result: Column, rule_id: Column, name: Column) -> Column:
    return let(result, lambda hit: F.when(hit["triggered"], F.struct(rule_id, F.coalesce(hit["reason"], name).alias("reason"))))


def rule_hits(ctx: RuleContext, rules: DataFrame, rule_ids: Sequence[str] | None = None) -> DataFrame:
    """(review_id, rule_id, reason) for every enabled rule of a built-in or caller-supplied type.

    The reason is the rule's name, unless a caller's function gives one. Rules
    of other types are skipped with a warning. All rules that look at one review
    at a time share one scan of the reviews.
    """
    local, shared, parts = [], {}, []
    for rule in enabled_rules(rules, rule_ids):
        kind, rule_id, name = rule["rule_type"], F.lit(rule["rule_id"]).alias("rule_id"), F.lit(rule["name"])
        if kind in ctx.custom:
            local.append(_callers_hit(ctx.custom[kind](rule["params"]), rule_id, name))
        elif kind in CONDITIONS:
            local.append(F.when(CONDITIONS[kind](ctx, rule["params"]), F.struct(rule_id, name.alias("reason"))))
        elif kind in SHARED:
            shared.setdefault(kind, []).append(rule)
        elif kind in DETECTORS:
            parts.append(DETECTORS[kind](ctx, rule["params"]).select("review_id", rule_id, name.alias("reason")))
        else:
            log.warning("skipping rule %s: no detector for type %r", rule["rule_id"], kind)
    if local:
        parts.append(ctx.reviews.select("review_id", F.inline(F.array_compact(F.array(*local)))))
    for kind, group in shared.items():
        name = F.create_map(*(F.lit(part) for rule in group for part in (rule["rule_id"], rule["name"])))
        parts.append(SHARED[kind](ctx, group).select("review_id", "rule_id", name[F.col("rule_id")].alias("reason")))
    if not parts:
        return ctx.reviews.sparkSession.createDataFrame([], "review_id string, rule_id string, reason string")
    return reduce(DataFrame.unionByName, parts).distinct()


def rule_flags(ctx: RuleContext, rules: DataFrame, rule_ids: Sequence[str] | None = None) -> DataFrame:
    """(review_id, rule_id) for every enabled rule that fires."""
    return rule_hits(ctx, rules, rule_ids).select("review_id", "rule_id")


def apply_rules(ctx: RuleContext, rules: DataFrame) -> DataFrame:
    """Flag rows for every enabled rule of a known (or caller-supplied) type."""
    f = rule_flags(ctx, rules)
    meta = rules.select("rule_id", F.col("name").alias("rule_name"), "rule_type", F.upper(wtrim("severity")).alias("severity"), "weight")
    return f.join(F.broadcast(meta), "rule_id").select("review_id", "rule_id", "rule_name", "rule_type", "severity", "weight")


def custom_rules(ctx: RuleContext, rules: DataFrame) -> DataFrame:
    """The caller's own rules next to the built-in ones, each hit with its reason.

    ``ctx.custom`` maps a rule type to a function from the rule's parameters to
    a struct<triggered boolean, reason string> over the reviews.
    """
    return rule_hits(ctx, rules)


def risk_score(flags: DataFrame, rules: DataFrame, cap: int = 100) -> DataFrame:
    """Sum of rule weights per review, exact in decimals, capped."""
    w = rules.select("rule_id", F.coalesce(F.col("weight"), F.lit(0)).cast("decimal(10,2)").alias("_w"))
    x = flags.select("review_id", "rule_id").distinct().join(F.broadcast(w), "rule_id")
    per = x.groupBy("review_id").agg(F.count(F.lit(1)).cast("int").alias("rule_count"), F.sum("_w").alias("_s"))
    return per.select("review_id", "rule_count", F.least(F.col("_s"), F.lit(cap).cast("decimal(10,2)")).cast("decimal(10,2)").alias("risk_score"))


def collect_verdicts(reviews: DataFrame, flags: DataFrame, rules: DataFrame) -> DataFrame:
    """One verdict per review, clean ones included: reasons in rule order, sources, highest severity, status."""
    meta = rules.select("rule_id", F.col("name").alias("_name"), "rule_type", severity_rank("severity").alias("_sev"))
    x = flags.select("review_id", "rule_id").distinct().join(F.broadcast(meta), "rule_id")
    per = x.groupBy("review_id").agg(
        F.sort_array(F.collect_list(F.struct("rule_id", "_name"))).alias("_r"),
        F.array_sort(F.collect_set("rule_type")).alias("sources"),
        F.max("_sev").alias("_sev"),
    )
    out = reviews.select("review_id").join(per, "review_id", "left")
    reasons = F.array_distinct(F.transform(F.coalesce("_r", F.array().cast("array<struct<rule_id:string,_name:string>>")), lambda s: s["_name"]))
    out = out.select(
        "review_id", reasons.alias("reasons"), F.coalesce("sources", F.array().cast("array<string>")).alias("sources"),
        severity_name(F.col("_sev")).alias("severity"),
    )
    flagged = F.size("reasons") > 0
    return out.select("review_id", flagged.alias("is_flagged"), "reasons", "sources", "severity", F.when(flagged, "flagged").otherwise("clean").alias("status"))


def blended_score(reviews: DataFrame, text_scores: Sequence[DataFrame], behavior_scores: Sequence[DataFrame],
                  text_weight: float = 0.4, behavior_weight: float = 0.6) -> DataFrame:
    """min(1, 0.4 strongest text signal + 0.6 strongest behavior signal of the author); missing counts 0.

    ``text_scores`` are (review_id, s) frames; ``behavior_scores`` (reviewer_id, s).
    """
    t = text_scores[0]
    for o in text_scores[1:]:
        t = t.unionByName(o)
    b = behavior_scores[0]
    for o in behavior_scores[1:]:
        b = b.unionByName(o)
    t = t.groupBy("review_id").agg(F.max("s").alias("_t"))
    b = b.groupBy("reviewer_id").agg(F.max("s").alias("_b"))
    x = reviews.select("review_id", "reviewer_id").join(t, "review_id", "left").join(b, "reviewer_id", "left")
    ts, bs = F.coalesce("_t", F.lit(0.0)), F.coalesce("_b", F.lit(0.0))
    blended = F.least(F.lit(1.0), F.lit(text_weight) * ts + F.lit(behavior_weight) * bs)
    out = x.select("review_id", ts.alias("text_score"), bs.alias("behavior_score"), blended.alias("blended"), F.greatest(ts, bs).alias("max_family"))
    return out.filter(F.col("blended") > 0)


SIGNAL_LABELS = (("rapid", "rapid_posting"), ("stuffing", "keyword_stuffing"), ("rating", "rating_manipulation"), ("other", "general"))


def classify_abuse(signals: DataFrame) -> DataFrame:
    """One label per review by precedence; ``signals`` holds (review_id, signal) rows."""
    names = [s for s, _ in SIGNAL_LABELS]
    per = signals.groupBy("review_id").agg(F.collect_set("signal").alias("_s"))
    ordered = F.array_compact(F.array(*[F.when(F.array_contains("_s", s), F.lit(s)) for s in names]))
    label = None
    for s, lab in SIGNAL_LABELS:
        cond = F.array_contains("_s", s)
        label = F.when(cond, F.lit(lab)) if label is None else label.when(cond, F.lit(lab))
    return per.select("review_id", label.alias("label"), ordered.alias("signals"))


def propagate_flags(reviews: DataFrame, flags: DataFrame) -> DataFrame:
    """Lift review flags to the reviewer and copy the reviewer's flag summary to all its reviews."""
    r = reviews.select("review_id", "reviewer_id")
    f = flags.join(r, "review_id")
    per = f.groupBy("reviewer_id").agg(
        F.count_distinct("review_id").alias("flag_count"), F.min("flagged_at").alias("first_flagged_at"), F.max("flagged_at").alias("last_flagged_at")
    )
    own = f.select("review_id").distinct().withColumn("own_flag", F.lit(True))
    x = r.join(per, "reviewer_id").join(own, "review_id", "left")
    return x.select("review_id", "reviewer_id", F.coalesce("own_flag", F.lit(False)).alias("own_flag"), "flag_count", "first_flagged_at", "last_flagged_at")


def condition_rules(rules: DataFrame) -> list[dict]:
    return [r for r in enabled_rules(rules) if r["rule_type"] == "conditions"]


KNOWN_CONDITIONS = ("account_age", "product_launch_age", "rating", "review_velocity_per_product", "review_content")


def apply_conditions(reviews: DataFrame, reviewers: DataFrame, products: DataFrame, rules: list[dict]) -> DataFrame:
    """Rules that AND conditions on account age, product age, rating, product velocity and copied text.

    Durations are compared at the review's ts; velocity is the product's
    reviews in [t - 1 h, t]; ``duplicates_across_products`` counts the distinct
    products carrying the exact same text. A null input makes a condition false
    and an unknown condition makes its rule match nothing.
    """
    r = reviews.filter(F.col("ts").isNotNull()).select(
        "review_id", "reviewer_id", "rating", "ts", norm_product("product_id").alias("product_id"), sha256_hex(F.col("text")).alias("_text")
    )
    vel = W.trailing_counts(r.select("review_id", "product_id", "ts"), "product_id", {"_vel": MICROS_PER_HOUR}).select("review_id", "_vel")
    dup = r.filter(F.col("_text").isNotNull()).groupBy("_text").agg(F.count_distinct("product_id").alias("_dup"))
    acc = reviewers.select("reviewer_id", "created_at")
    prod = products.select(norm_product("product_id").alias("_pid"), "launched_at")
    x = (
        r.join(vel, "review_id", "left").join(dup, "_text", "left").join(acc, "reviewer_id", "left")
        .join(prod, F.col("product_id") == F.col("_pid"), "left")
    )
    ops = {"<": lambda a, b: a < b, ">": lambda a, b: a > b, "<=": lambda a, b: a <= b, ">=": lambda a, b: a >= b, "==": lambda a, b: a == b}

    def condition(name: str, spec: dict) -> Column:
        op = spec.get("operator")
        val = spec.get("value")
        if name == "account_age" and op in ops:
            return ops[op](micros("ts") - micros("created_at"), F.lit(duration_micros(str(val))))
        if name == "product_launch_age" and op in ops:
            return ops[op](micros("ts") - micros("launched_at"), F.lit(duration_micros(str(val))))
        if name == "rating" and op in ops:
            return ops[op](F.col("rating"), F.lit(val))
        if name == "review_velocity_per_product" and op in ops:
            n = int(str(val).split("/")[0])
            return ops[op](F.col("_vel"), F.lit(n))
        if name == "review_content" and op == "duplicates_across_products":
            return F.col("_dup") >= int(spec.get("threshold", 2))
        return F.lit(False)

    matched = []
    for rule in sorted(rules, key=lambda r: r["rule_id"]):
        cond = F.lit(True)
        for name, spec in rule["params"].items():
            if name not in KNOWN_CONDITIONS or not isinstance(spec, dict):
                cond = F.lit(False)
                break
            cond = cond & F.coalesce(condition(name, spec), F.lit(False))
        matched.append(F.when(cond, F.struct(F.lit(rule["name"]).alias("n"), severity_rank(F.lit(rule["severity"])).alias("s"))))
    if not matched:
        return reviews.sparkSession.createDataFrame([], "review_id string, matched_rules array<string>, severity string")
    arr = F.array_compact(F.array(*matched))
    out = x.select("review_id", arr.alias("_m")).filter(F.size("_m") > 0)
    return out.select(
        "review_id", F.transform("_m", lambda m: m["n"]).alias("matched_rules"),
        severity_name(F.array_max(F.transform("_m", lambda m: m["s"]))).alias("severity"),
    )
