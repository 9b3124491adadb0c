"""Find licence statements in texts by ordered signature rules."""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.arrays import let
from reviewlens.llm.blocks import unused

NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
OPEN, CLOSE = "\x01", "\x02"  # white space or control characters never occur in cleaned words


@dataclass(frozen=True)
class Rule:
    """A signature: ``pattern`` can only match where the word ``keyword`` occurs. Lower ranks go first."""

    rank: int
    section: str
    confidence: float
    label: str
    keyword: str
    pattern: str


def read_rules(text: str | None = None) -> list[Rule]:
    """The rules of a signature table, by default the one that comes with the package."""
    text = text or Path(__file__).with_name("license_rules.txt").read_text("utf-8")
    rules, section, confidence = [], "", 1.0
    for line in filter(None, map(str.strip, text.splitlines())):
        if line.startswith("["):
            number, section = line.strip("[]").split(maxsplit=1)
            confidence = float(number)
        elif not line.startswith("#"):
            label, keyword, pattern = (part.strip() for part in line.split("|", 2))
            rules.append(Rule(len(rules), section, confidence, label, keyword, pattern))
    return rules


def cleaned(text: Column) -> Column:
    """The text's words, A-Z in lower case, joined by one space."""
    return F.trim(F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_IN_WORDS, " "))


def places(clean: Column, rule: Column) -> Column:
    """Where a rule matches whole words: first word and the one after the last, counted from 0."""
    marked = F.regexp_replace(clean, F.concat(F.lit("(?<![^ ])(?:"), rule["pattern"], F.lit(")(?![^ ])")), F.lit(f"{OPEN}$0{CLOSE}"))

    def spans(words: Column) -> Column:
        first = F.filter(F.transform(words, lambda w, i: F.when(w.startswith(OPEN), i)), lambda i: i.isNotNull())
        last = F.filter(F.transform(words, lambda w, i: F.when(w.endswith(CLOSE), i)), lambda i: i.isNotNull())
        return F.zip_with(first, last, lambda a, b: F.struct(
            rule["rank"].alias("rank"), rule["section"].alias("section"), rule["confidence"].alias("confidence"), rule["label"].alias("label"),
            a.cast("long").alias("first_word"), (b + 1).cast("long").alias("end_word"),
        ))

    return let(F.split(marked, " "), spans)


def standing(found: Column) -> Column:
    """Matches that do not lie within a match of a rule that goes first."""

    def covers(other: Column, own: Column) -> Column:
        return (other["rank"] < own["rank"]) & (other["first_word"] <= own["first_word"]) & (other["end_word"] >= own["end_word"])

    return let(found, lambda all_found: F.filter(all_found, lambda own: ~F.exists(all_found, lambda other: covers(other, own))))


def scan(docs: DataFrame, text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``, the licence statements found in the whole text.

    Each entry has ``rank``, ``section``, ``confidence`` and ``label`` of its
    rule and the words it spans (``first_word``, ``end_word``). Only the rules
    whose keyword occurs are tried, so most texts cost no more than their words.
    Where matches overlap, one that lies within that of an earlier rule is
    dropped. A null or empty text has no words and no entries; columns of the
    two names are replaced. Nothing is shuffled.
    """
    rules = rules or read_rules()
    table = F.array(*(F.struct(*(F.lit(getattr(rule, name)).alias(name) for name in Rule.__dataclass_fields__)) for rule in rules))
    keywords = F.array(*map(F.lit, sorted({rule.keyword for rule in rules})))

    def matches(clean: Column, present: Column) -> Column:
        tried = F.filter(table, lambda r: F.array_contains(present, r["keyword"]))
        return standing(F.flatten(F.transform(tried, lambda r: places(clean, r))))

    none = F.array().cast("array<struct<rank:int,section:string,confidence:double,label:string,first_word:bigint,end_word:bigint>>")
    clean, words, present = (unused(docs, name) for name in ("clean", "words", "present"))
    found = let(F.struct(F.col(clean).alias("clean"), F.col(present).alias("present")), lambda s: matches(s["clean"], s["present"]))
    return (
        docs.drop("n_words", "licenses")
        .withColumn(clean, cleaned(F.col(text)))
        .withColumn(words, F.split(clean, " "))
        .withColumn("n_words", F.when(F.col(clean) == "", 0).otherwise(F.size(words)).cast("long"))
        .withColumn(present, F.array_intersect(words, keywords))
        .withColumn("licenses", F.when(F.size(present) > 0, found).otherwise(none))
        .drop(clean, words, present)
    )
