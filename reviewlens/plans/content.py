"""Jobs that read review text and the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.lexicon import active_terms, term_table
from reviewlens.functions.text import norm_product
from reviewlens.functions.time import age_days, ts_lit
from reviewlens.operators import content as C
from reviewlens.operators.prep import current_reviews
from reviewlens.plans import AS_OF
from reviewlens.sources.tables import Tables


def _cur(t: Tables, *cols: str) -> DataFrame:
    return current_reviews(t.reviews, list(cols))


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    return C.normalize_text(_cur(Tables(spark, folder), "text"))


def tokenize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return C.tokenize(_cur(Tables(spark, folder), "text"))


def text_features(spark: SparkSession, folder: str) -> DataFrame:
    return C.text_features(_cur(Tables(spark, folder), "text", "rating"))


def top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return C.top_keywords(_cur(Tables(spark, folder), "text"))


def sentiment_label(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    lex = t.lexicon
    return C.sentiment_label(_cur(t, "text"), active_terms(lex, ["positive"]), active_terms(lex, ["negative"]))


def keyword_matches(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return C.keyword_matches(_cur(t, "text", "title"), active_terms(t.lexicon, ["fake_review"]))


def lexicon_term_hits(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return C.lexicon_term_hits(_cur(t, "text"), term_table(t.lexicon))


def contact_spam(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return C.contact_spam(_cur(t, "text"), active_terms(t.lexicon, ["spam"]))


def external_links(spark: SparkSession, folder: str) -> DataFrame:
    return C.external_links(_cur(Tables(spark, folder), "text"))


def low_entropy_text(spark: SparkSession, folder: str) -> DataFrame:
    return C.low_entropy(_cur(Tables(spark, folder), "text"))


def style_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return C.style_anomalies(_cur(Tables(spark, folder), "text"))


def extreme_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    lex = t.lexicon
    return C.extreme_sentiment(_cur(t, "text"), active_terms(lex, ["positive"]), active_terms(lex, ["negative"]))


def rating_text_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return C.rating_text_mismatch(_cur(Tables(spark, folder), "text", "title", "rating"))


def moderate_content(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    lex = t.lexicon
    return C.moderate_content(
        _cur(t, "text"), active_terms(lex, ["spam"]), active_terms(lex, ["hate"]), active_terms(lex, ["illegal"]),
        active_terms(lex, ["positive"]), active_terms(lex, ["negative"]),
    )


def keyword_stuffing(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return C.keyword_stuffing(_cur(t, "text"), active_terms(t.lexicon, ["spam"]))


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    return C.repeated_words(_cur(Tables(spark, folder), "text"))


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return C.repeated_phrases(_cur(Tables(spark, folder), "text"))


def weighted_pattern_score(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    lex = t.lexicon
    return C.weighted_patterns(
        _cur(t, "text"), active_terms(lex, ["fake_review"]), active_terms(lex, ["spam", "incentivized"]), active_terms(lex, ["negative"])
    )


def content_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return C.fingerprints(_cur(Tables(spark, folder), "text", "title", "ip"))


def _with_age(t: Tables, cur: DataFrame, as_of) -> DataFrame:
    acc = t.reviewers.select("reviewer_id", age_days("created_at", ts_lit(as_of)).alias("account_age_days"))
    return cur.join(acc, "reviewer_id")


def fake_positive(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    cur = _with_age(t, _cur(t, "reviewer_id", "rating", "text"), as_of)
    return C.fake_positive(cur, active_terms(t.lexicon, ["fake_review"]))


def competitor_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Products sold by the seller of the most-reviewed product (ties to the smaller product ID)."""
    counts = reviews.groupBy(norm_product("product_id").alias("product_id")).agg(F.count(F.lit(1)).alias("n"))
    top = counts.agg(F.min(F.struct((-F.col("n")).alias("nn"), F.col("product_id").alias("pid"))).alias("t")).select(F.col("t.pid").alias("_top"))
    pdim = products.select(norm_product("product_id").alias("product_id"), "seller_id")
    seller = pdim.join(top, F.col("product_id") == F.col("_top")).select(F.col("seller_id").alias("_seller"))
    return pdim.join(seller, F.col("seller_id") == F.col("_seller")).select("product_id").distinct()


def fake_negative(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    cur = _cur(t, "reviewer_id", "product_id", "rating", "text")
    comp = competitor_products(cur, t.products).withColumn("is_competitor", F.lit(True))
    x = _with_age(t, cur.withColumn("product_id", norm_product("product_id")), as_of).join(comp, "product_id", "left")
    return C.fake_negative(x, active_terms(t.lexicon, ["negative"]))
