"""The daily batch scan: landed review files to one verdict per review.

Read JSON-array files with an explicit schema, keep the latest delivery of
each review, enrich with accounts and products (left joins), apply the
new-account, new-product and copied-text rules, and write the verdicts as
JSON. One lazy plan; work crosses nodes only at the shuffles on review_id,
reviewer, product and text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.text import norm_product, sha256_hex
from reviewlens.functions.time import age_days, ts_lit
from reviewlens.operators.prep import current_reviews
from reviewlens.plans import AS_OF
from reviewlens.sources.files import read_json_documents

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()), T.StructField("product_id", T.StringType()),
    T.StructField("reviewer_id", T.StringType()), T.StructField("seller_id", T.StringType()),
    T.StructField("order_id", T.StringType()), T.StructField("rating", T.IntegerType()),
    T.StructField("title", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("verified", T.BooleanType()),
    T.StructField("helpful_votes", T.IntegerType()), T.StructField("total_votes", T.IntegerType()),
    T.StructField("ip", T.StringType()), T.StructField("device_id", T.StringType()),
    T.StructField("marketplace", T.StringType()), T.StructField("image_urls", T.ArrayType(T.StringType())),
    T.StructField("ingested_at", T.TimestampType()),
])


def scan_verdicts(reviews: DataFrame, reviewers: DataFrame, products: DataFrame, as_of=AS_OF,
                  account_days: int = 15, product_days: int = 14, recent_days: int = 7,
                  account_reviews: int = 3, product_reviews: int = 10) -> DataFrame:
    """One row per kept review with the rules that fired, in fixed order."""
    t = ts_lit(as_of)
    cur = current_reviews(reviews, ["product_id", "reviewer_id", "text", "ts"])
    r = cur.filter(F.col("ts").isNotNull() & (F.col("ts") <= t)).withColumn("product_id", norm_product("product_id"))
    acc = reviewers.select("reviewer_id", age_days("created_at", t).alias("_acc_age"))
    prod = products.select(norm_product("product_id").alias("_pid"), age_days("launched_at", t).alias("_prod_age"))
    x = r.join(acc, "reviewer_id", "left").join(prod, F.col("product_id") == F.col("_pid"), "left").drop("_pid")
    x = x.withColumn("_recent", age_days("ts", t) <= recent_days)

    young = x.filter((F.col("_acc_age") <= account_days) & F.col("_recent"))
    young_hits = young.groupBy("reviewer_id").count().filter(F.col("count") >= account_reviews).select("reviewer_id")
    new_account = young.join(young_hits, "reviewer_id", "left_semi").select("review_id", F.lit(True).alias("_na"))

    fresh = x.filter((F.col("_prod_age") <= product_days) & F.col("_recent"))
    fresh_hits = fresh.groupBy("product_id").count().filter(F.col("count") >= product_reviews).select("product_id")
    new_product = fresh.join(fresh_hits, "product_id", "left_semi").select("review_id", F.lit(True).alias("_np"))

    texts = x.filter(F.col("text").isNotNull() & (F.col("text") != "")).select("review_id", "product_id", sha256_hex(F.col("text")).alias("text"))
    shared = texts.groupBy("text").agg(F.count(F.lit(1)).alias("_n"), F.count_distinct("product_id").alias("_p")).filter(
        (F.col("_n") >= 2) & (F.col("_p") >= 2)
    ).select("text")
    copied = texts.join(shared, "text", "left_semi").select("review_id", F.lit(True).alias("_ic"))

    out = x.join(new_account, "review_id", "left").join(new_product, "review_id", "left").join(copied, "review_id", "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("_na"), F.lit("new_account")), F.when(F.col("_np"), F.lit("new_product")), F.when(F.col("_ic"), F.lit("identical_content")),
    ))
    out = out.select("review_id", "product_id", "reviewer_id", reasons.alias("reasons"))
    return out.select("review_id", "product_id", "reviewer_id", (F.size("reasons") > 0).alias("is_flagged"), "reasons")


def batch_abuse_scan(spark: SparkSession, landing: str, reviewers: DataFrame, products: DataFrame, out: str, as_of=AS_OF) -> DataFrame:
    """Run the scan over landed JSON-array files and write the verdicts as JSON under ``out``."""
    reviews = read_json_documents(spark, landing, REVIEW_SCHEMA)
    verdicts = scan_verdicts(reviews, reviewers, products, as_of)
    verdicts.write.mode("overwrite").json(out)
    return spark.read.schema("review_id string, product_id string, reviewer_id string, is_flagged boolean, reasons array<string>").json(out)
