"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a table, which is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import benchmarks, language, packing, simhash, substrings
from reviewlens.llm.queries import held_out
from reviewlens.session import stored
from reviewlens.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognizable language: null texts and those without a letter."""
    model = language.fit(docs.where(~held_out()))
    return language.identify(docs, model).where(F.col("lang_pred") != language.UNDETERMINED).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in up to three bits."""
    return simhash.without_near_duplicates(docs).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 words and more that occur more than once."""
    left = substrings.remove_repeated(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    leaks = benchmarks.overlaps(keyed, read_table(spark, folder, "benchmark"), key="_text_key")
    return keyed.join(leaks.select("_text_key").distinct(), "_text_key", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and lay it out in training sequences."""
    return packing.pack(docs, packing.tokenizer_file())


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
