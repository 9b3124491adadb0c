"""Lexicon term sets.

The lexicon is a configuration table kept by people: it does not grow with the
reviews. Term sets are read once on the Spark driver and sent to the executors
as one array literal, so matching needs no join, and the plan stays the same
for ten terms or a hundred thousand.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import wtrim

def active_terms(lexicon: DataFrame, categories: Iterable[str] | None = None) -> list[str]:
    """Distinct active terms, trimmed and lower-cased, sorted, optionally of some categories."""
    df = lexicon.filter(F.col("active") == F.lit(True))
    if categories is not None:
        df = df.filter(F.col("category").isin(list(categories)))
    df = df.select(F.lower(wtrim("term")).alias("term")).filter(F.col("term") != "").distinct()
    return sorted(r["term"] for r in df.collect())


def term_table(lexicon: DataFrame) -> list[dict]:
    """Collapsed active terms with weight (greatest, null as 0), category and severity of that row."""
    df = (
        lexicon.filter(F.col("active") == F.lit(True))
        .select(
            F.lower(wtrim("term")).alias("term"),
            F.col("category"),
            F.upper(wtrim("severity")).alias("severity"),
            F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight"),
        )
        .filter(F.col("term") != "")
    )
    best = df.groupBy("term").agg(
        F.min(F.struct((-F.col("weight")).alias("nw"), F.col("category"), F.col("severity"), F.col("weight"))).alias("b")
    )
    rows = best.select("term", "b.category", "b.severity", "b.weight").collect()
    return sorted(({"term": r["term"], "category": r["category"], "severity": r["severity"], "weight": float(r["weight"])} for r in rows), key=lambda d: d["term"])
