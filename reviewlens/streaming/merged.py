"""Result tables kept current from the review stream, corrected reviews included.

A review counts by its newest delivery. When a micro-batch brings a newer one,
both what it says and what the replaced delivery said may change results. Each
job therefore recomputes the parts (a reviewer, or a product's two hours) that
either delivery belongs to, and writes them with the batch's number. A part's
latest computation counts, so nothing is updated in place, and a replayed batch
writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import norm_product, wtrim
from reviewlens.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, floor_div, micros
from reviewlens.operators import windows as W
from reviewlens.streaming.state import BATCH, BatchTables, run_to_end

DELIVERY = {"product_id": "string", "reviewer_id": "string", "rating": "int", "ts": "timestamp", "ip": "string", "device_id": "string", "ingested_at": "timestamp"}
DELIVERIES = "review_id string, " + ", ".join(f"{name} {kind}" for name, kind in DELIVERY.items())


def newest(deliveries: DataFrame) -> DataFrame:
    """Each review's delivery with the greatest ingested_at."""
    best = deliveries.groupBy("review_id").agg(F.max_by(F.struct(*DELIVERY), "ingested_at").alias("_r"))
    return best.select("review_id", "_r.*")


def merge_deliveries(batch: DataFrame, tables: BatchTables, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Record the batch and return (current reviews, all deliveries so far of the reviews in the batch), both with a time."""
    rows = batch.withColumn("product_id", norm_product("product_id")).select("review_id", *DELIVERY)
    tables.write(newest(rows), "deliveries", batch_id)
    known = tables.read("deliveries", DELIVERIES, before=batch_id + 1)
    changed = known.join(known.where(F.col(BATCH) == batch_id).select("review_id"), "review_id", "left_semi")
    return newest(known).where("ts is not null"), changed.where("ts is not null")


def write_parts(tables: BatchTables, name: str, parts: DataFrame, rows: DataFrame, batch_id: int) -> None:
    """Write recomputed ``rows`` and which ``parts`` they cover, also those that have no row any more."""
    tables.write(rows, name, batch_id)
    tables.write(parts, f"{name}_parts", batch_id)


def latest_parts(tables: BatchTables, name: str, schema: str, keys: dict[str, str]) -> DataFrame:
    """The rows of each part's latest computation."""
    parts = tables.read(f"{name}_parts", ", ".join(f"{key} {kind}" for key, kind in keys.items()))
    return tables.read(name, schema).join(parts.groupBy(*keys).agg(F.max(BATCH).alias(BATCH)), [*keys, BATCH]).drop(BATCH)


def burst_members_stream(reviews: DataFrame, root: str, checkpoint: str, hours: int = 2, n: int = 10, **run) -> None:
    """Keep the reviews that lie in a burst of their product.

    A product's time is cut into cells of ``hours``. A review can change the
    membership of reviews in its own cell and the two beside it, which in turn
    depend on one more cell on either side.
    """
    tables = BatchTables(reviews.sparkSession, root)
    cell = floor_div(micros("ts"), hours * MICROS_PER_HOUR)

    def around(cells: DataFrame, reach: int) -> DataFrame:
        return cells.select("product_id", F.explode(F.sequence(F.col("cell") - reach, F.col("cell") + reach)).alias("cell")).distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        current, changed = merge_deliveries(batch, tables, batch_id)
        touched = changed.select("product_id", cell.alias("cell")).distinct().persist()
        context = current.withColumn("cell", cell).join(around(touched, 2), ["product_id", "cell"], "left_semi")
        members = W.burst_members(context, hours, n).withColumn("cell", cell)
        parts = around(touched, 1)
        write_parts(tables, "burst_members", parts, members.join(parts, ["product_id", "cell"], "left_semi"), batch_id)
        touched.unpersist()

    run_to_end(reviews, handle, checkpoint, "burst_members", **run)


def burst_members_table(spark: SparkSession, root: str) -> DataFrame:
    schema = "review_id string, product_id string, ts timestamp, burst_start timestamp, burst_end timestamp, burst_count bigint, cell bigint"
    rows = latest_parts(BatchTables(spark, root), "burst_members", schema, {"product_id": "string", "cell": "bigint"})
    return rows.select("review_id", "product_id", "ts", "burst_start", "burst_end", "burst_count")


def running_profiles(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One profile per reviewer, with recent activity up to their own last review."""
    category = F.lower(wtrim("category"))
    known = products.select(norm_product("product_id").alias("product_id"), F.when(category != "", category).alias("category"))
    last = reviews.groupBy("reviewer_id").agg(F.max("ts").alias("last_ts"))
    rows = reviews.join(last, "reviewer_id")
    rating = F.when(F.col("rating").between(1, 5), F.col("rating"))

    def recent(days: int):
        return F.count_if(micros("ts") >= micros("last_ts") - days * MICROS_PER_DAY).alias(f"count_{days}d")

    def last_known(name: str):
        return F.max_by(name, F.when(F.col(name) != "", F.struct("ts", "review_id")))

    main = rows.groupBy("reviewer_id").agg(
        F.count("*").alias("review_count"), F.coalesce(F.sum(rating), F.lit(0)).cast("long").alias("rating_sum"), F.avg(rating).alias("rating_mean"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), recent(1), recent(7), recent(30),
        F.count_distinct("product_id").alias("distinct_products"), last_known("ip").alias("last_ip"), last_known("device_id").alias("last_device"),
    )
    per = reviews.join(known, "product_id").where("category is not null").groupBy("reviewer_id", "category").agg(F.count("*").alias("n"))
    counts = per.groupBy("reviewer_id").agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("category", "n")))).alias("category_counts"))
    return main.join(counts, "reviewer_id", "left").withColumn(
        "category_counts", F.coalesce("category_counts", F.create_map().cast("map<string,bigint>"))
    ).select(*PROFILE)


PROFILE = {
    "reviewer_id": "string", "review_count": "bigint", "rating_sum": "bigint", "rating_mean": "double", "first_ts": "timestamp",
    "last_ts": "timestamp", "count_1d": "bigint", "count_7d": "bigint", "count_30d": "bigint", "distinct_products": "bigint",
    "category_counts": "map<string,bigint>", "last_ip": "string", "last_device": "string",
}


def reviewer_profiles_stream(reviews: DataFrame, products: DataFrame, root: str, checkpoint: str, **run) -> None:
    """Keep a profile per reviewer; a batch recomputes those of the reviewers that its reviews name or named before."""
    tables = BatchTables(reviews.sparkSession, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        current, changed = merge_deliveries(batch, tables, batch_id)
        touched = changed.where("reviewer_id is not null").select("reviewer_id").distinct().persist()
        profiles = running_profiles(current.join(touched, "reviewer_id", "left_semi"), products)
        write_parts(tables, "profiles", touched, profiles, batch_id)
        touched.unpersist()

    run_to_end(reviews, handle, checkpoint, "reviewer_profiles", **run)


def reviewer_profiles_table(spark: SparkSession, root: str) -> DataFrame:
    schema = ", ".join(f"{name} {kind}" for name, kind in PROFILE.items())
    return latest_parts(BatchTables(spark, root), "profiles", schema, {"reviewer_id": "string"}).select(*PROFILE)
