"""Values that many rows share, such as addresses that are listed many times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reviewlens.operators.accounts import blocklist_entries, longest_listings
from reviewlens.operators.joins import blocklist_matches
from reviewlens.operators.validation import bundles

MAY = dt.datetime(2024, 5, 1)
ENTRIES = "entity_type string, value string, severity string, reason string, active boolean, expires_at timestamp"


def listed(spark, last):
    """Made-up address that 500 feeds list, each a day longer than the one before; ``last`` ends the final entry."""
    rows = [("ip", "192.0.2.7 ", "LOW" if day else "HIGH", None, True, MAY + dt.timedelta(days=day)) for day in range(499)]
    return spark.createDataFrame([*rows, ("IP_ADDRESS", "192.0.2.7", "low", None, True, last)], ENTRIES)


def test_a_value_listed_often_meets_each_review_once(spark):
    entries = longest_listings(blocklist_entries(listed(spark, None)))
    assert [tuple(row) for row in entries.collect()] == [("IP", "192.0.2.7", None)]
    ends = longest_listings(blocklist_entries(listed(spark, MAY)), "severity").orderBy("severity").collect()
    assert [(row["severity"], row["expires_at"]) for row in ends] == [("HIGH", MAY), ("LOW", MAY + dt.timedelta(days=498)), ("low", MAY)]


def test_reviews_without_an_order_are_spread_over_tasks(spark):
    ids = spark.range(4000).select(F.format_string("r%d", "id").alias("review_id"))
    reviews = ids.select("review_id", *(F.lit(None).cast(kind).alias(name) for name, kind in (("order_id", "string"), ("rating", "int"), ("text", "string"), ("ts", "timestamp"))),
                         F.col("review_id").alias("product_id"), F.col("review_id").alias("reviewer_id"))
    products = spark.createDataFrame([("p", "Kettle")], "product_id string, name string")
    reviewers = spark.createDataFrame([("u", "Ann", MAY)], "reviewer_id string, name string, created_at timestamp")
    purchases = spark.createDataFrame([("o", "u", 1, MAY)], "order_id string, reviewer_id string, line_no int, purchased_at timestamp")
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        sizes = [row["count"] for row in bundles(reviews, products, reviewers, purchases).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 4000 and max(sizes) < 1000
