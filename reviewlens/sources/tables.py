"""Access to the review tables stored as Parquet under one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "reviews", "reviewers", "products", "sellers", "purchases", "decisions", "reports",
    "blocklist", "raw_messages", "lexicon", "rules",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; Parquet keeps predicate pushdown and column pruning."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy table handles for one folder: ``Tables(spark, folder).reviews``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
