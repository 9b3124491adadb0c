"""Jobs joining reviews with accounts, catalog, purchases, blocklists, decisions and reports.

Also the moderation, reporting and scoring jobs built on those joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import norm_product
from reviewlens.operators import joins as J
from reviewlens.operators import moderation as M
from reviewlens.operators import reports as Q
from reviewlens.operators import scoring as R
from reviewlens.operators import validation as V
from reviewlens.operators.accounts import new_account_volume as _nav
from reviewlens.operators.accounts import refresh_blocklist
from reviewlens.operators.accounts import rating_bias as _rb
from reviewlens.operators.content import extreme_sentiment as _es
from reviewlens.operators.content import lexicon_term_hits as _lth
from reviewlens.operators.content import repeated_words as _rw
from reviewlens.functions.lexicon import active_terms, term_table
from reviewlens.operators import content as C
from reviewlens.operators import windows as W
from reviewlens.operators.prep import current_reviews, flag_events, latest_status
from reviewlens.plans import AS_OF
from reviewlens.plans.behavior import velocity_rules
from reviewlens.session import job_store, stored
from reviewlens.sources.keyed import KeyedTable
from reviewlens.sources.tables import Tables
from reviewlens.streaming.state import keep

# Rules whose flags make up a review's risk score and verdict.
SCORED_RULES = ("RL004", "RL005", "RL008", "RL009", "RL017", "RL020", "RL022")


def _cur(t: Tables, *cols: str) -> DataFrame:
    return current_reviews(t.reviews, list(cols) if cols else None)


def enrich_reviews(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return J.enrich(_cur(t, "product_id", "reviewer_id", "seller_id", "ts", "rating"), t.reviewers, t.products)


def blocklist_matches(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return J.blocklist_matches(_cur(t, "reviewer_id", "ip", "text", "ts"), t.blocklist)


def reviews_without_purchase(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return J.without_purchase(_cur(t, "product_id", "reviewer_id", "verified"), t.purchases)


def new_account_no_orders(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return J.new_account_no_orders(_cur(t, "reviewer_id", "ts"), t.reviewers, as_of)


def flag_details(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return J.flag_details(t.decisions, _cur(t, "product_id", "reviewer_id", "rating", "ts"), t.products, t.reviewers)


def review_evidence(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return J.review_evidence(_cur(t, "product_id", "reviewer_id", "rating", "ts", "ip", "text"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return J.exact_duplicates(_cur(t, "reviewer_id", "product_id", "text", "ts"))


# ---- moderation state -------------------------------------------------------

MARK = "2024-05-01 00:00:00"


def moderation_apply_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Analysts' latest valid decisions. The store gets the updated reviews (``reviews``) and what was rejected (``rejected``)."""
    t = Tables(spark, folder)
    cur = _cur(t)
    rejected = M.decision_validity(t.decisions, cur).where("reject_reason is not null").select(*t.decisions.columns, "reject_reason")
    keep(rejected, "moderation_apply_decisions", folder, "rejected")
    applied = M.apply_decisions(t.decisions, cur)
    reviews = keep(cur.join(applied, "review_id", "left"), "moderation_apply_decisions", folder, "reviews")
    return reviews.where("status is not null").select(*applied.columns)


def upsert_reviews(spark: SparkSession, folder: str, mark=MARK) -> DataFrame:
    """Patch-merge the deliveries after ``mark`` into the snapshot of those up to it, and store the new snapshot."""
    r = Tables(spark, folder).reviews
    cols = ["product_id", "reviewer_id", "rating", "title", "text", "ts", "ip"]
    before = F.col("ingested_at") <= F.lit(mark).cast("timestamp")
    merged = M.upsert(r.filter(before), r.filter(~before), "review_id", "ingested_at", cols, patch=True)
    return keep(merged, "upsert_reviews", folder, "reviews")


def insert_new_reviews(spark: SparkSession, folder: str, mark=MARK) -> DataFrame:
    r = Tables(spark, folder).reviews.select("review_id", "product_id", "reviewer_id", "rating", "text", "ts", "ingested_at")
    before = F.col("ingested_at") <= F.lit(mark).cast("timestamp")
    return M.insert_new(r.filter(before), r.filter(~before), "review_id", "ingested_at")


def merge_flags(spark: SparkSession, folder: str, mark=MARK) -> DataFrame:
    """Flags per review and category. Those before ``mark`` and those since are two batches, each merged once into the stored table."""
    d = Tables(spark, folder).decisions
    flags = flag_events(d)
    old = F.col("flagged_at") < F.lit(mark).cast("timestamp")
    table = KeyedTable(spark, job_store(spark, "merge_flags", f"{folder} {mark}"), ["review_id", "category"], M.flag_folds())
    table.merge(M.flag_counts(flags.filter(old)), f"before {mark}")
    table.merge(M.flag_counts(flags.filter(~old)), f"from {mark}")
    return M.with_flag_status(table.read(), d)


def merge_counters(spark: SparkSession, folder: str, mark=MARK) -> DataFrame:
    """Hourly counters per product. Reviews landed up to ``mark`` and those since are two batches, each merged once into the stored table."""
    r = Tables(spark, folder).reviews.select("review_id", "product_id", "ts", "ingested_at")
    first = r.groupBy("review_id").agg(F.min_by(F.struct("product_id", "ts", "ingested_at"), F.col("ingested_at")).alias("_r")).select("review_id", "_r.*")
    before = F.col("ingested_at") <= F.lit(mark).cast("timestamp")
    table = KeyedTable(spark, job_store(spark, "merge_counters", f"{folder} {mark}"), ["product_id", "window_start"], M.counter_folds())
    table.merge(M.hourly_counters(first.filter(before)), f"up to {mark}")
    table.merge(M.hourly_counters(first.filter(~before)), f"after {mark}")
    return table.read()


def audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    return M.audit_trail(Tables(spark, folder).decisions)


def reviewer_history(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return M.reviewer_history(_cur(t, "reviewer_id", "ts"), t.decisions)


def build_cases(spark: SparkSession, folder: str) -> DataFrame:
    return M.build_cases(Tables(spark, folder).decisions)


# ---- scoring ----------------------------------------------------------------

RULE_COLUMNS = ("product_id", "reviewer_id", "rating", "title", "text", "ts", "ip", "device_id")


def reviewed(t: Tables) -> DataFrame:
    """The current reviews with the columns that rules read, as a stored table: each rule then reads only its own columns."""
    return stored(_cur(t, *RULE_COLUMNS), "current-reviews")


def rule_context(t: Tables, as_of=AS_OF, cur: DataFrame | None = None) -> R.RuleContext:
    """Detector inputs. The current reviews feed every rule, so they are computed and stored once."""
    cur = cur if cur is not None else reviewed(t)
    return R.RuleContext(reviews=cur, lexicon=t.lexicon, reviewers=t.reviewers, products=t.products, blocklist=t.blocklist, as_of=as_of)


def scored_flags(t: Tables, cur: DataFrame | None = None) -> DataFrame:
    return R.rule_flags(rule_context(t, cur=cur), t.rules, SCORED_RULES)


def risk_score(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.risk_score(scored_flags(t), t.rules)


def collect_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    cur = reviewed(t)
    return R.collect_verdicts(cur, scored_flags(t, cur), t.rules)


def apply_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every enabled rule of the rule table over the current reviews, as flag rows."""
    t = Tables(spark, folder)
    return R.apply_rules(rule_context(t), t.rules)


def short_extreme_rule(params: dict) -> Column:
    """Example caller rule: a very short text with an extreme rating."""
    words = F.size(F.filter(F.split(F.coalesce(F.col("text"), F.lit("")), r"(?U)\s+"), lambda p: p != ""))
    hit = (words < int(params.get("max_words", 4))) & F.col("rating").isin(1, 5)
    return F.struct(F.coalesce(hit, F.lit(False)).alias("triggered"), F.lit(None).cast("string").alias("reason"))


def custom_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Caller-supplied rule functions run beside the built-in ones (here for the custom_script type)."""
    t = Tables(spark, folder)
    ctx = rule_context(t)
    ctx.custom = {"custom_script": short_extreme_rule}
    return R.custom_rules(ctx, t.rules)


def apply_conditions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    cur = _cur(t, "product_id", "reviewer_id", "rating", "text", "ts")
    return R.apply_conditions(cur, t.reviewers, t.products, R.condition_rules(t.rules))


def blended_score(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    cur = _cur(t, "product_id", "reviewer_id", "rating", "text", "ts")
    lex = t.lexicon
    texts = [
        _rw(cur).select("review_id", F.col("confidence").alias("s")),
        _es(cur, active_terms(lex, ["positive"]), active_terms(lex, ["negative"])).select("review_id", F.col("confidence").alias("s")),
        _lth(cur, term_table(lex)).select("review_id", F.col("content_score").alias("s")).distinct(),
    ]
    behavior = [
        _rb(cur, t.products).select("reviewer_id", F.col("score").alias("s")),
        _nav(cur, t.reviewers, as_of).select("reviewer_id", F.col("score").alias("s")),
    ]
    return R.blended_score(cur, texts, behavior)


def classify_abuse(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    cur = _cur(t, "product_id", "reviewer_id", "rating", "text", "ts", "ip")
    lex = t.lexicon
    spam = active_terms(lex, ["spam"])

    def sig(df: DataFrame, name: str) -> DataFrame:
        return df.select("review_id", F.lit(name).alias("signal"))

    signals = [
        sig(W.trailing_velocity(cur, velocity_rules(t.rules)), "rapid"),
        sig(W.rapid_new_account(cur, t.reviewers), "rapid"),
        sig(C.keyword_stuffing(cur, spam), "stuffing"),
        sig(C.repeated_words(cur), "stuffing"),
        sig(W.rating_outliers(cur), "rating"),
        sig(C.contact_spam(cur, spam), "other"),
        sig(C.external_links(cur), "other"),
    ]
    u = signals[0]
    for s in signals[1:]:
        u = u.unionByName(s)
    return R.classify_abuse(u)


def propagate_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.propagate_flags(_cur(t, "reviewer_id"), flag_events(t.decisions))


# ---- reports and queues ----------------------------------------------------

def flag_summary(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return Q.flag_summary(M.flags_with_status(Tables(spark, folder).decisions), as_of)


def flag_trend(spark: SparkSession, folder: str, start="2024-03-01", end="2024-05-31") -> DataFrame:
    return Q.flag_trend(flag_events(Tables(spark, folder).decisions), start, end)


def category_breakdown(spark: SparkSession, folder: str, start="2024-04-01", end="2024-05-01") -> DataFrame:
    return Q.category_breakdown(flag_events(Tables(spark, folder).decisions), start, end)


def top_flagged_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    t = Tables(spark, folder)
    cur = _cur(t, "product_id").withColumn("product_id", norm_product("product_id"))
    products = t.products.withColumn("product_id", norm_product("product_id"))
    return Q.top_flagged_products(flag_events(t.decisions), cur, products, k)


def _scores(t: Tables, cur: DataFrame) -> DataFrame:
    return R.risk_score(scored_flags(t, cur), t.rules).select("review_id", "risk_score")


def page_flagged(spark: SparkSession, folder: str, number: int = 3, size: int = 50) -> DataFrame:
    t = Tables(spark, folder)
    s = _scores(t, reviewed(t))
    out = Q.page(s, [F.col("risk_score").desc(), F.col("review_id")], number, size)
    return out.select("review_id", "risk_score", "position", "total_rows", "total_pages")


def page_after_cursor(spark: SparkSession, folder: str, above: int = 20, cursor_row: int = 20, size: int = 20) -> DataFrame:
    """Rows after the cursor; the cursor (the 20th row) is read once on the driver, as a client would hold it."""
    t = Tables(spark, folder)
    s = stored(_scores(t, reviewed(t)).filter(F.col("risk_score") > above), "risk-scores")
    head = s.orderBy(F.col("risk_score").desc(), F.col("review_id")).offset(cursor_row - 1).limit(1).collect()
    if not head:
        return s.limit(0).withColumn("position", F.lit(0).cast("long"))
    out = Q.page_after(s, "risk_score", "review_id", (head[0]["risk_score"], head[0]["review_id"]), size)
    return out.select("review_id", "risk_score", "position")


def _open_flag_state(t: Tables, cur: DataFrame):
    flags = flag_events(t.decisions)
    status = latest_status(t.decisions)
    scores = _scores(t, cur)
    return flags, status, scores


def flagged_candidates(t: Tables, cur: DataFrame, scores: DataFrame) -> DataFrame:
    """Flagged reviews with status, score, first flag time and flag categories."""
    per = flag_events(t.decisions).groupBy("review_id").agg(
        F.min("flagged_at").alias("first_flagged_at"), F.array_sort(F.collect_set("category")).alias("categories")
    )
    return (
        cur.join(per, "review_id").join(latest_status(t.decisions), "review_id", "left").join(scores, "review_id", "left")
        .withColumn("status", F.coalesce("status", F.lit("new")))
        .withColumn("score", F.coalesce("risk_score", F.lit(0).cast("decimal(10,2)")))
    )


def search_flagged(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    cur = reviewed(t)
    cand = flagged_candidates(t, cur, _scores(t, cur))
    return Q.search_flagged(cand, ("flagged", "needs_investigation"), (25, 100), ("2024-04-01", "2024-04-30"), "refund")


def moderation_queue(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    t = Tables(spark, folder)
    cur = reviewed(t)
    flags, status, scores = _open_flag_state(t, cur)
    fl = flags.groupBy("review_id").agg(F.max("flagged_at").alias("_flag_ts"))
    reps = V.validate_reports(t.reports).filter("is_valid")
    rp = reps.groupBy("review_id").agg(F.max_by("source", F.struct("ts", "report_id")).alias("_src"), F.max("ts").alias("_rep_ts"))
    x = cur.join(fl, "review_id", "left").join(rp, "review_id", "left").filter(F.col("_flag_ts").isNotNull() | F.col("_rep_ts").isNotNull())
    x = x.join(status, "review_id", "left").withColumn("status", F.coalesce("status", F.lit("new")))
    x = x.filter(F.col("status").isin("flagged", "needs_investigation", "new")).join(scores, "review_id", "left")
    sources = F.array_sort(F.array_compact(F.array(F.when(F.col("_flag_ts").isNotNull(), F.lit("system")), F.col("_src"))))
    entries = x.select(
        "review_id", "text", F.coalesce("risk_score", F.lit(0).cast("decimal(10,2)")).alias("score"), sources.alias("sources"),
        F.greatest("_flag_ts", "_rep_ts").alias("last_event"),
    )
    return Q.moderation_queue(entries, k)


# ---- validation -------------------------------------------------------------

def cleanse_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return V.cleanse(Tables(spark, folder).reviews)


def validate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return V.validate(Tables(spark, folder).reviews)


def split_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Route every delivery; one pass writes valid rows and dead letters to folders of their own."""
    return keep(V.route_dead_letters(Tables(spark, folder).reviews), "split_dead_letters", folder, "deliveries", partition_by=["route"])


def validate_bundles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    cur = _cur(t, "product_id", "reviewer_id", "order_id", "rating", "text", "ts")
    return V.validate_bundles(V.bundles(cur, t.products, t.reviewers, t.purchases))


def split_entities(spark: SparkSession, folder: str) -> DataFrame:
    return V.split_entities(Tables(spark, folder).reviews)


def validate_reports(spark: SparkSession, folder: str) -> DataFrame:
    return V.validate_reports(Tables(spark, folder).reports).select("report_id", "is_valid", "errors", "comment_clean", "status", "priority")


def blocklist_refresh(spark: SparkSession, folder: str, internal_feed: str = "internal") -> DataFrame:
    """Partner blocklist entries to add to the internal list."""
    return refresh_blocklist(Tables(spark, folder).blocklist, internal_feed)


# Brute-force statement of the blocklist refresh, for comparison in tests.
BLOCKLIST_REFRESH_SQL = """
WITH n AS (
  SELECT feed,
         CASE WHEN upper(trim(entity_type)) IN ('IP', 'IP_ADDRESS') THEN 'IP'
              WHEN upper(trim(entity_type)) IN ('ACCOUNT', 'REVIEWER_ID') THEN 'ACCOUNT'
              WHEN upper(trim(entity_type)) = 'DOMAIN' THEN 'DOMAIN' END AS entity_type,
         trim(value) AS v
  FROM blocklist
), m AS (
  SELECT feed, entity_type, CASE WHEN entity_type = 'ACCOUNT' THEN upper(v) ELSE lower(v) END AS value
  FROM n WHERE entity_type IS NOT NULL
)
SELECT entity_type, value, list_sort(list(DISTINCT feed)) AS feeds, 'ACTIVE' AS status
FROM m
WHERE feed <> 'internal'
  AND NOT EXISTS (SELECT 1 FROM m i WHERE i.feed = 'internal' AND i.entity_type = m.entity_type AND i.value = m.value)
GROUP BY entity_type, value
"""
