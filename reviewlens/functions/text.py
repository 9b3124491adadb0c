"""Column expressions for review text.

All helpers return JVM-side Column expressions, so they stay inside whole-stage
code generation. Java regular expressions need ``(?U)`` to make ``\\w``, ``\\s``
and ``\\b`` Unicode-aware, as Python's are by default.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.arrays import let

# Stop words used by the token-based detectors, in the order they are listed.
STOP_WORDS = (
    "this", "is", "a", "an", "the", "i", "it", "to", "and", "for",
    "with", "my", "me", "you", "not", "of", "product", "review", "in",
)

WHITESPACE_RE = r"(?U)\s+"
# The characters of Unicode white space, which ``(?U)\\s`` matches.
WHITESPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
NOT_AFTER_WORD, NOT_BEFORE_WORD = r"(?U)(?<!\w)", r"(?!\w)"
SPECIAL_RE = r"([\\.^$|?*+()\[\]{}\-])"  # characters with a meaning of their own in a regular expression
ASCII_PUNCT_RE = r"[!\"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wtrim(c: str | Column) -> Column:
    """Trim Unicode white space (spaces, tabs, line breaks, no-break spaces)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def blank_to_null(c: str | Column) -> Column:
    t = wtrim(c)
    return F.when(t == "", F.lit(None)).otherwise(t)


def norm_product(c: str | Column = "product_id") -> Column:
    """Product IDs arrive lower-cased or padded; compare trimmed and upper-cased."""
    return F.upper(wtrim(c))


def text_or_empty(c: str | Column = "text") -> Column:
    return F.coalesce(col_of(c), F.lit(""))


def is_ascii(text: Column) -> Column:
    """Whether all characters are ASCII: there ``\\w`` and ``\\s`` mean the same without ``(?U)``, and match much faster."""
    return F.octet_length(text) == F.length(text)


def words(c: str | Column = "text") -> Column:
    """Pieces of the text split on runs of white space, empty pieces dropped."""
    text = text_or_empty(c)
    parts = F.when(is_ascii(text), F.split(text, r"\s+")).otherwise(F.split(text, WHITESPACE_RE))
    return F.filter(parts, lambda p: p != "")


def word_count(c: str | Column = "text") -> Column:
    return F.size(words(c))


def tokens(c: str | Column = "text", shortest: int = 1) -> Column:
    """Lower-cased maximal runs of at least ``shortest`` Unicode word characters, in order."""
    text = text_or_empty(c)
    plain, unicode = (F.regexp_extract_all(F.lower(text), F.lit(f"{flag}\\w{{{shortest},}}"), 0) for flag in ("", "(?U)"))
    return F.when(is_ascii(text), plain).otherwise(unicode)


def content_tokens(toks: Column) -> Column:
    """Purely alphabetic tokens that are not stop words."""
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.filter(toks, lambda t: t.rlike(r"(?U)^\p{IsAlphabetic}+$") & ~F.array_contains(stop, t))


def code_points(c: Column) -> Column:
    """Length in Unicode code points (Spark's ``length`` counts code points)."""
    return F.length(c)


def count_matches(c: Column, pattern: str) -> Column:
    return F.regexp_count(c, F.lit(pattern))


def count_of_class(c: Column, others: str) -> Column:
    """Number of characters left after removing all runs of ``others``, a regular expression for one character."""
    return F.length(F.regexp_replace(c, f"{others}+", ""))


def count_char(c: Column, char: str | Column) -> Column:
    """How often one character occurs."""
    return F.length(c) - F.length(F.replace(c, F.lit(char) if isinstance(char, str) else char, F.lit("")))


def term_list(terms: Iterable[str]) -> Column:
    """The terms as one array literal, whose size does not change the plan."""
    return F.from_json(F.lit(json.dumps(list(terms))), "array<string>")


def substring_hits(c: Column, terms: Iterable[str]) -> Column:
    """Array of the terms that occur in ``c`` as substrings, in the given order."""
    return let(c, lambda text: F.filter(term_list(terms), lambda t: text.contains(t)))


# What must stand around a term, by the way of matching it.
AROUND = {"word": (NOT_AFTER_WORD, NOT_BEFORE_WORD), "substring": ("", ""), "padded": ("(?<![^ ])", "(?![^ ])"), "regex": ("", "")}


def term_counts(c: Column, terms: Iterable[str], mode: str = "word") -> Column:
    """array<struct<term, n>>: the terms that occur in ``c`` and how often, in the given order.

    ``mode``: as whole words, as any ``substring``, ``padded`` by spaces (or the
    text's ends) on both sides, or as a ``regex``. Except for regular
    expressions, a pattern is tried only for terms that the text contains.
    """
    before, after = AROUND[mode]

    def quoted(t: Column) -> Column:
        return t if mode == "regex" else F.concat(F.lit(before), F.regexp_replace(t, SPECIAL_RE, r"\\$1"), F.lit(after))

    def counts(text: Column) -> Column:
        found = term_list(terms) if mode == "regex" else F.filter(term_list(terms), lambda t: text.contains(t))
        counted = F.transform(found, lambda t: F.struct(t.alias("term"), F.regexp_count(text, quoted(t)).alias("n")))
        return F.filter(counted, lambda h: h["n"] > 0)

    return let(c, counts)


def sha256_hex(c: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of a string."""
    return F.sha2(c, 256)


def try_cast(c: Column, to: str) -> Column:
    """Cast that gives null instead of failing (safe under ANSI mode)."""
    return c.try_cast(to)
