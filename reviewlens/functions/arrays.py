"""Array helpers built from Spark's higher-order functions (JVM-side, no Python).

``item_runs`` turns a list into its distinct items with first position and
count by sorting (item, position) pairs once and reading run boundaries, so a
long text costs O(n log n) rather than a pass per distinct item.

Inside a lambda, any reference to an outer expression is re-evaluated for
every element. Every helper therefore binds the values it reuses with
``let`` and only touches bound lambda variables inside the per-element
functions, which keeps the cost linear in the array length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a bound variable."""
    return F.transform(F.array(value), body)[0]


def at0(arr: Column, idx: Column) -> Column:
    """0-based element access that gives null out of range (safe in ANSI mode)."""
    return F.try_element_at(arr, idx + F.lit(1))


_EMPTY_RUNS = "array<struct<v:string,p:int,n:int>>"


def item_runs(items: Column) -> Column:
    """array<struct<v, p, n>>: distinct items ``v`` sorted, first 0-based position ``p``, count ``n``."""
    pairs = F.sort_array(F.transform(items, lambda x, i: F.struct(x.alias("v"), i.alias("p"))))

    def runs_of(s: Column) -> Column:
        m = F.size(s)
        starts = F.filter(
            F.sequence(F.lit(0), m - 1),
            lambda k: (k == 0) | (at0(s, k)["v"] != at0(s, k - 1)["v"]),
        )

        def emit(st: Column) -> Column:
            return F.transform(
                st,
                lambda k, i: F.struct(
                    at0(s, k)["v"].alias("v"),
                    at0(s, k)["p"].alias("p"),
                    (F.coalesce(at0(st, i + 1), F.size(s)) - k).alias("n"),
                ),
            )

        return F.when(m > 0, let(starts, emit)).otherwise(F.array().cast(_EMPTY_RUNS))

    return let(pairs, runs_of)


def first_repeated(items: Column, min_count: int) -> Column:
    """struct<p, v, n> of the item occurring ``min_count`` times or more whose first position is earliest, or null.

    In the sorted list such an item equals the one ``min_count - 1`` places on,
    so positions and counts are looked up for repeated items only.
    """

    def found(x: Column) -> Column:
        often = let(F.sort_array(x), lambda s: F.array_distinct(F.filter(s, lambda v, i: v == F.get(s, i + (min_count - 1)))))
        first = F.array_min(F.transform(often, lambda v: F.struct((F.array_position(x, v) - 1).cast("int").alias("p"), v.alias("v"))))
        return let(first, lambda f: F.when(f.isNotNull(), F.struct(f["p"].alias("p"), f["v"].alias("v"), let(f["v"], lambda v: F.size(F.filter(x, lambda y: y == v))).alias("n"))))

    return let(items, found)


def top_items(runs: Column, k: int) -> Column:
    """Up to ``k`` items by count descending, ties to the earlier first occurrence."""
    ordered = F.sort_array(F.transform(runs, lambda r: F.struct((-r["n"]).alias("nn"), r["p"].alias("p"), r["v"].alias("v"))))
    return F.transform(F.slice(ordered, 1, k), lambda r: r["v"])


def ngrams(words: Column, size: int) -> Column:
    """Phrases of ``size`` consecutive words joined by a space."""

    def grams(w: Column) -> Column:
        n = F.size(w)
        seq = F.sequence(F.lit(1), n - size + 1)
        out = F.transform(seq, lambda i: F.array_join(F.slice(w, i, size), " "))
        return F.when(n >= size, out).otherwise(F.array().cast("array<string>"))

    return let(words, grams)
