"""Connected components, and the rings of accounts that share devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of ``links`` (a, b).

    Labels spread over the links, and in each step every node also takes over
    the label of its label, so long chains need few steps. A step only takes
    minimums per node, which are formed before the shuffle, so a node of very
    many links is never gathered in one place. Each step's labels are stored in
    the shared folder, where they outlive a lost executor.
    """
    pairs = links.where("a <> b").select("a", "b")
    both = stored(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        spread = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        roots = labels.select(F.col("node").alias("new"), F.col("component").alias("root"))
        moved = stored(
            spread.join(roots, "new").select("node", "old", F.least("new", "root").alias("component")), "labels"
        )
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels


def account_rings(reviews: DataFrame) -> DataFrame:
    """Accounts connected through shared devices, directly or over other accounts.

    ``reviews`` has one row per review with reviewer_id and device_id. Every
    account of a device is linked to the smallest one, not to each other, so a
    device of many accounts costs one link per account. Null and empty device
    IDs link nothing.
    """
    device = F.when(F.col("device_id") != "", F.col("device_id")).alias("device_id")
    used = stored(
        reviews.where("reviewer_id is not null").groupBy("reviewer_id", device).agg(F.count("*").alias("reviews")), "devices-used"
    )
    shared = used.where("device_id is not null").groupBy("device_id").agg(F.min("reviewer_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = used.join(shared, "device_id").select(F.col("reviewer_id").alias("a"), "b")
    members = components(links).select(F.col("node").alias("reviewer_id"), F.col("component").alias("ring_id"))
    in_rings = used.join(members, "reviewer_id")
    # A device belongs to one ring only, so its accounts are reduced before the rings are counted.
    devices = in_rings.where("device_id is not null").select("ring_id", "device_id").distinct().groupBy("ring_id").agg(F.count("*").alias("devices"))
    accounts = members.groupBy("ring_id").agg(F.count("*").alias("accounts"))
    reviewed = in_rings.groupBy("ring_id").agg(F.sum("reviews").alias("reviews"))
    return members.join(accounts.join(devices, "ring_id").join(reviewed, "ring_id"), "ring_id").select(
        "reviewer_id", "ring_id", "accounts", "devices", "reviews"
    )
