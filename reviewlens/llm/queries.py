"""Ready-made corpus jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import benchmarks, language, licenses, packing, sharding, simhash, substrings, tokens, toxicity, vectors, warc, whitening
from reviewlens.sources.tables import read_table

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is in the fifth that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by a model fitted on four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(~held_out()))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_unsure").alias("ambiguous")
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is at least 0.93."""
    return vectors.near_duplicates(read_table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its tokens."""
    pieces = packing.pack(read_table(spark, folder, "documents"), packing.tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "tier", "step_group"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in up to three bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once the passages of 35 words that recur anywhere are gone."""
    left = substrings.remove_repeated(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, with the places of three fixed phrases."""
    found = licenses.scan(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    labels = lambda entries: F.array_join(F.array_sort(F.array_distinct(F.transform(entries, lambda e: e["label"]))), ",")
    phrases = F.filter("licenses", lambda e: e["section"] == "phrases")
    starts = F.transform("phrases", lambda e: e["first_word"])
    return found.withColumn("phrases", phrases).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(F.col("phrases")).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda e: e["confidence"])), F.lit(0.0)).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a passage of a benchmark item."""
    return benchmarks.overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic, by the labelled examples of four fifths of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, folder, "labels").where(~held_out()))
    return toxicity.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards with equal numbers of documents, where documents of the same text lie together."""
    placed = sharding.shard(read_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record reads after a round trip through web archives."""
    pages = warc.with_revisits(read_table(spark, folder, "pages"))
    records = warc.read(warc.write(pages, warc.archive_folder(pages)), payloads=False)
    number = lambda name: F.expr(f"try_cast(substring_index({name}, ':', -1) as long)")
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "problem"
    )


def token_counts(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return tokens.count_tokens(docs, tokens.model_file()).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading components of all distinct ones."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))
