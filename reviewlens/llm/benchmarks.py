"""Find passages of benchmarks in training texts, also where some words were replaced."""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.arrays import let
from reviewlens.session import stored

# In any 8 to 20 words of which 80 % are equal, one of these fits somewhere on equal words only.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 3, 5, 6), (0, 1, 2, 5, 7))
MOST_FILTER_BITS = 27  # 16 MiB


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")


def seeds(found: Column, at: Column) -> Column:
    """One hash per mask of the words that the mask selects, counted from ``at``; null where the words end before."""
    return F.array(*(
        F.when(at + max(mask) < F.size(found), F.xxhash64(F.lit(n), *(F.get(found, at + o) for o in mask))) for n, mask in enumerate(MASKS)
    ))


def seed_filter(index: DataFrame) -> Column:
    """Whether ``_seed`` can be in ``index``: true for all of its seeds and for few others.

    A bitmap of about 16 bits per seed, but never above 16 MiB, that every task
    gets as a constant. A larger index lets more other seeds through.
    """
    count = index.count()
    bits = min(MOST_FILTER_BITS, max(16, round(log2(16 * count + 1))))
    place = F.pmod(F.col("_seed"), F.lit(1 << bits))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    empty = index.sparkSession.range(1 << bits - 6).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = empty.unionAll(index.select(F.floor(place / 64).alias("word"), one.alias("bits"))).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bitmap = words.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("bitmap")).scalar()
    return F.getbit(F.get(bitmap, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1


def overlap(text: Column, item: Column, shift: Column, span: int, share: float) -> Column:
    """How well the item, laid over the text, matches in its best ``span`` words: ``share`` and ``first_word``.

    ``first_word`` is the first equal word in the text of the first stretch that
    reaches ``share``; null if none does.
    """
    same = let(text, lambda text: F.transform(item, lambda word, i: F.coalesce(F.get(text, i + shift) == word, F.lit(False)).cast("int")))

    def judged(flags: Column) -> Column:
        size = F.least(F.size(flags), F.lit(span))
        equal = lambda start: F.aggregate(F.slice(flags, start, size), F.lit(0), lambda a, b: a + b)
        counts = F.transform(F.sequence(F.lit(1), F.size(flags) - size + 1), equal)

        def found(counts: Column) -> Column:
            start = F.array_position(F.transform(counts, lambda n: n / size >= share), True)
            first = F.when(start > 0, start + F.array_position(F.slice(flags, start.cast("int"), size), 1) - 2 + shift)
            return F.struct((F.array_max(counts) / size).alias("share"), first.cast("long").alias("first_word"))

        return let(counts, found)

    return let(same, judged)


def overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_id: str = "item_id",
             item_text: str = "text", span: int = 20, share: float = 0.8, least: int = 8) -> DataFrame:
    """One row per text and benchmark item that overlap: key, item, ``first_word`` in the text and ``share``.

    They overlap if, laid over each other at some shift, at least ``share`` of
    ``span`` consecutive words of the item are equal (of all its words if it
    has fewer). Candidates agree in the words that one of several masks selects
    from a short stretch, whatever stands in between, so replaced words do not
    hide a passage. All places of all texts and items are looked up. With the
    default ``span``, ``share`` and ``least``, no overlap is missed.
    ``first_word`` is where the best match begins.

    Items of under ``least`` words, null and empty texts overlap with nothing,
    and empty tables give no rows. Rows of the same key are reported together,
    also for a null key. Only places whose hash can occur in the benchmark are
    shuffled, and texts are compared once per item and shift.
    """
    items = benchmark.select(F.col(item_id).alias("_item"), words(F.col(item_text)).alias("_item_words")).where(F.size("_item_words") >= least)
    starts = lambda found: F.explode(F.sequence(F.lit(0), F.size(found) - 1))
    index = (
        items.select("_item", "_item_words", starts("_item_words").alias("_from"))
        .select("_item", "_from", F.explode(seeds(F.col("_item_words"), F.col("_from"))).alias("_seed")).where("_seed is not null")
    )
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    places = (
        texts.select("_key", words(F.col("_text")).alias("_words")).select("_key", "_words", starts("_words").alias("_at"))
        .select("_key", "_at", F.explode(seeds(F.col("_words"), F.col("_at"))).alias("_seed"))
        .where(seed_filter(index))
    )
    hits = places.join(index, "_seed").select(F.col("_key").alias("_hit"), "_item", (F.col("_at") - F.col("_from")).alias("_shift")).distinct()
    # Stored, so that Spark knows their size: while hits are few, they are sent to the texts and no text is shuffled.
    laid = texts.join(stored(hits, "benchmark-hits"), F.col("_key").eqNullSafe(F.col("_hit"))).join(items, "_item").withColumn("_words", words(F.col("_text")))
    judged = laid.select("_key", "_item", overlap(F.col("_words"), F.col("_item_words"), F.col("_shift"), span, share).alias("found"))
    order = F.struct("found.share", (-F.col("found.first_word")).alias("back"))
    best = judged.where(F.col("found.share") >= share).groupBy("_key", "_item").agg(F.max(order).alias("best"))
    return best.select(
        F.col("_key").alias(key), F.col("_item").alias(item_id), (-F.col("best.back")).alias("first_word"), F.col("best.share").alias("share")
    )
