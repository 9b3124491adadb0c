"""Jobs over per-review trailing windows and hourly volume buckets."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.time import duration_micros
from reviewlens.operators import windows as W
from reviewlens.operators.prep import current_reviews
from reviewlens.sources.tables import Tables


def _current(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return current_reviews(Tables(spark, folder).reviews, list(cols))


def review_burst_members(spark: SparkSession, folder: str, hours: float = 2, n: int = 10) -> DataFrame:
    """Reviews that lie in a burst of >= n reviews of one product within ``hours``."""
    return W.burst_members(_current(spark, folder, "product_id", "ts"), hours=hours, n=n)


# Brute-force statement of the burst membership, for comparison in tests.
BURST_MEMBERS_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS k FROM reviews) WHERE k = 1
), r AS (
  SELECT review_id, upper(trim(product_id)) AS product_id, ts,
         row_number() OVER (PARTITION BY upper(trim(product_id)) ORDER BY ts, review_id) AS rn
  FROM cur WHERE ts IS NOT NULL
), c AS (
  SELECT a.product_id, a.rn, a.ts, min(b.rn) AS left_rn, min(b.ts) AS start_ts, count(*) AS cnt
  FROM r a JOIN r b ON a.product_id = b.product_id AND b.ts >= a.ts - INTERVAL 2 HOUR AND b.rn <= a.rn
  GROUP BY a.product_id, a.rn, a.ts HAVING count(*) >= 10
)
SELECT x.review_id, x.product_id, x.ts,
       arg_min(c.start_ts, c.rn) AS burst_start, arg_min(c.ts, c.rn) AS burst_end, arg_min(c.cnt, c.rn) AS burst_count
FROM r x JOIN c ON x.product_id = c.product_id AND x.rn BETWEEN c.left_rn AND c.rn
GROUP BY x.review_id, x.product_id, x.ts
"""


def velocity_rules(rules: DataFrame, rule_type: str = "trailing_velocity") -> list[dict]:
    """Enabled trailing-count rules from the rule table, parsed on the driver (a small config table)."""
    rows = rules.filter((F.col("enabled") == F.lit(True)) & (F.col("rule_type") == rule_type)).collect()
    out = []
    for r in sorted(rows, key=lambda r: r["rule_id"]):
        p = json.loads(r["params"] or "{}")
        out.append({
            "rule_id": r["rule_id"], "key": p["key"], "window_us": duration_micros(str(p["window"])),
            "op": p.get("op", ">"), "n": int(p["n"]), "others": bool(p.get("others", False)),
        })
    return out


def trailing_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the rule table's trailing-count thresholds per product, reviewer or IP."""
    t = Tables(spark, folder)
    cur = current_reviews(t.reviews, ["product_id", "reviewer_id", "ip", "ts"])
    return W.trailing_velocity(cur, velocity_rules(t.rules))


def polarity_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return W.polarity_bursts(_current(spark, folder, "product_id", "ts", "rating"))


def new_account_activity(spark: SparkSession, folder: str) -> DataFrame:
    return W.new_account_activity(_current(spark, folder, "product_id", "reviewer_id", "ts"))


def spam_accounts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return W.spam_accounts(current_reviews(t.reviews, ["product_id", "reviewer_id", "seller_id", "ts"]), t.products)


def rating_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return W.rating_outliers(_current(spark, folder, "product_id", "reviewer_id", "rating"))


def ip_activity(spark: SparkSession, folder: str) -> DataFrame:
    return W.ip_activity(_current(spark, folder, "product_id", "reviewer_id", "ip", "ts"))


def rapid_new_account(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return W.rapid_new_account(current_reviews(t.reviews, ["reviewer_id", "ts"]), t.reviewers)


def velocity_buckets(spark: SparkSession, folder: str, alert_above: int = 50) -> DataFrame:
    b = W.hourly_buckets(_current(spark, folder, "product_id", "ts", "rating"))
    return b.withColumn("alert", F.col("review_count") > alert_above)


VELOCITY_BUCKETS_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS k FROM reviews) WHERE k = 1
)
SELECT upper(trim(product_id)) AS product_id, date_trunc('hour', ts) AS window_start, count(*) AS review_count,
       count(*) FILTER (WHERE rating >= 4) AS positive_count, count(*) FILTER (WHERE rating <= 2) AS negative_count,
       coalesce(sum(rating) FILTER (WHERE rating BETWEEN 1 AND 5), 0) AS rating_sum,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS rating_mean,
       count(*) > 50 AS alert
FROM cur WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def volume_zscore(spark: SparkSession, folder: str) -> DataFrame:
    return W.volume_zscore(_current(spark, folder, "product_id", "ts", "rating"))


def rolling_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return W.rolling_velocity(_current(spark, folder, "product_id", "ts", "rating"))
