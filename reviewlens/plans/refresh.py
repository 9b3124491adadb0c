"""Periodic jobs that keep one row per reviewer, product or returned account, and what they return in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import moderation as M
from reviewlens.operators import refresh as R
from reviewlens.operators.prep import current_reviews
from reviewlens.plans import AS_OF
from reviewlens.plans.accounts_sql import AS_OF as AS_OF_SQL
from reviewlens.plans.table_sql import MODERATION_APPLY_DECISIONS_SQL
from reviewlens.session import job_store
from reviewlens.sources.keyed import KeyedTable, latest
from reviewlens.sources.tables import Tables


def refreshed(rows: DataFrame, job: str, folder: str, key: str) -> DataFrame:
    """Put ``rows`` into the job's stored table, where they replace those of the same key, and return them."""
    names = [name for name in rows.columns if name != key]
    table = KeyedTable(rows.sparkSession, job_store(rows.sparkSession, job, folder), [key], latest(*names))
    table.merge(rows)
    return table.newest().select(*rows.columns)


def reviewer_metrics(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Metrics of the reviewers active in the last 30 days, one stored row per reviewer."""
    cur = current_reviews(Tables(spark, folder).reviews, ["product_id", "reviewer_id", "rating", "ts"])
    return refreshed(R.reviewer_metrics(cur, as_of), "reviewer_metrics", folder, "reviewer_id")


def refresh_product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's rating and review count without abusive and removed reviews, one stored row per product."""
    t = Tables(spark, folder)
    cur = current_reviews(t.reviews, ["product_id", "rating"])
    return refreshed(R.product_ratings(cur, t.products, M.apply_decisions(t.decisions, cur)), "refresh_product_ratings", folder, "product_id")


def hijacked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that came back with a burst of reviews after a month of silence."""
    return R.hijacked_accounts(current_reviews(Tables(spark, folder).reviews, ["product_id", "reviewer_id", "ts", "ip", "device_id"]))


CURRENT = """
cur AS (
  SELECT * REPLACE (upper(trim(product_id)) AS product_id)
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS k FROM reviews) WHERE k = 1
)"""

REVIEWER_METRICS_SQL = f"""
WITH {CURRENT}, known AS (SELECT * FROM cur WHERE ts <= {AS_OF_SQL}),
average AS (SELECT product_id, avg(rating) AS mean FROM known WHERE rating BETWEEN 1 AND 5 GROUP BY product_id),
recent AS (
  SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY reviewer_id ORDER BY ts) AS gap FROM known WHERE ts >= {AS_OF_SQL} - INTERVAL 30 DAY
)
SELECT reviewer_id, count(*) AS review_frequency_30d, count(DISTINCT product_id) AS product_diversity_30d,
       avg(gap) / 3.6e9 AS review_velocity_avg_hours, avg(rating - mean) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating_deviation_30d
FROM recent LEFT JOIN average USING (product_id) GROUP BY reviewer_id
"""

REFRESH_PRODUCT_RATINGS_SQL = f"""
WITH {CURRENT}, decided AS ({MODERATION_APPLY_DECISIONS_SQL}), judged AS (
  SELECT product_id AS key, CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS stars,
         review_id IN (SELECT review_id FROM decided WHERE status IN ('abusive', 'removed')) AS bad FROM cur
)
SELECT p.product_id, count(*) FILTER (WHERE NOT bad) AS total_reviews, coalesce(avg(stars) FILTER (WHERE NOT bad), 0) AS average_rating,
       count(*) FILTER (WHERE bad) AS excluded_reviews, coalesce(avg(stars), 0) AS unfiltered_rating
FROM products AS p LEFT JOIN judged ON key = upper(trim(p.product_id)) GROUP BY p.product_id
"""

HIJACKED_ACCOUNTS_SQL = f"""
WITH {CURRENT}, r AS (SELECT * FROM cur WHERE CAST(ts AS DATE) <> DATE '1970-01-01'),
back AS (
  SELECT DISTINCT reviewer_id, ts AS t, (SELECT max(ts) FROM r AS b WHERE b.reviewer_id = a.reviewer_id AND b.ts < a.ts) AS silent_since
  FROM r AS a WHERE NOT EXISTS (SELECT 1 FROM r AS b WHERE b.reviewer_id = a.reviewer_id AND b.ts < a.ts AND b.ts >= a.ts - INTERVAL 30 DAY)
), burst AS (
  SELECT back.*, r.product_id, nullif(ip, '') AS ip, nullif(device_id, '') AS device_id
  FROM back JOIN r USING (reviewer_id) WHERE silent_since IS NOT NULL AND ts BETWEEN t AND t + INTERVAL 24 HOUR
)
SELECT reviewer_id, t AS returned_at, silent_since, count(*) AS burst_reviews, count(DISTINCT product_id) AS burst_products,
       count(DISTINCT ip) FILTER (WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.reviewer_id = burst.reviewer_id AND ts < t AND r.ip = burst.ip)) AS new_ips,
       count(DISTINCT device_id) FILTER (
         WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.reviewer_id = burst.reviewer_id AND ts < t AND r.device_id = burst.device_id)
       ) AS new_devices
FROM burst GROUP BY ALL HAVING count(*) >= 5
"""
