"""Text detectors and text preparation, each a row-local projection over reviews.

Everything here is a narrow transformation (no shuffle): term lists from the
lexicon arrive as Python lists and become array literals; regular
expressions run in the JVM with ``(?U)`` for Unicode-aware classes.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import arrays as A
from reviewlens.functions.text import (
    ASCII_PUNCT_RE,
    NOT_AFTER_WORD,
    NOT_BEFORE_WORD,
    STOP_WORDS,
    blank_to_null,
    content_tokens,
    count_char,
    count_matches,
    count_of_class,
    sha256_hex,
    substring_hits,
    term_counts,
    text_or_empty,
    tokens,
    words,
)


def _collapse(c: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(c, r"(?U)\s+", " "), r"^ | $", "")


def normalize_text(df: DataFrame, text: str = "text") -> DataFrame:
    """Five normalized forms of the text: basic, html, ml, social and alnum."""
    low = F.lower(F.col(text))

    def no_pd(c: Column) -> Column:
        return F.regexp_replace(F.regexp_replace(c, ASCII_PUNCT_RE, ""), "[0-9]", "")

    social = F.regexp_replace(low, r"(?U)(?:https?://|www\.)\S*", "")
    social = F.regexp_replace(social, r"(?U)[@#]\w+", "")
    social = F.regexp_replace(social, r"(?U)[^\p{L}\s]", "")
    return df.select(
        "review_id",
        _collapse(low).alias("basic"),
        _collapse(no_pd(F.regexp_replace(low, "<[^>]*>", ""))).alias("html"),
        _collapse(no_pd(low)).alias("ml"),
        _collapse(social).alias("social"),
        _collapse(F.regexp_replace(low, r"(?U)[^\p{L}\p{Nd}\s]", "")).alias("alnum"),
    )


def tokenize(df: DataFrame, text: str = "text") -> DataFrame:
    """Words (white-space pieces), tokens (lower-cased word runs) and content tokens."""
    toks = tokens(text)
    return df.select("review_id", words(text).alias("words"), toks.alias("tokens"), content_tokens(toks).alias("content_tokens"))


def text_features(df: DataFrame) -> DataFrame:
    """Simple numeric text features used by the classifier."""
    t = text_or_empty("text")
    low = F.lower(t)
    n = F.length(t)
    return df.select(
        "review_id",
        n.alias("text_length"),
        F.size(words("text")).alias("word_count"),
        count_matches(t, r"\p{Lu}").cast("int").alias("capitals"),
        (count_matches(t, r"[.,!?;:]") / F.when(n == 0, F.lit(1)).otherwise(n)).cast("double").alias("punctuation_ratio"),
        count_matches(t, "!").cast("int").alias("exclamations"),
        low.contains("spam").alias("has_spam"),
        low.contains("free").alias("has_free"),
        low.contains("gift").alias("has_gift"),
        F.coalesce(F.col("rating"), F.lit(0)).alias("rating"),
    )


# Word runs of three characters and more that are no stop words.
KEYWORD_RE = rf"{NOT_AFTER_WORD}(?!(?:{'|'.join(w for w in STOP_WORDS if len(w) > 2)}){NOT_BEFORE_WORD})\w{{3,}}"


def top_keywords(df: DataFrame, k: int = 3) -> DataFrame:
    """The up to k most frequent keywords, ties to the earlier first occurrence."""
    return df.select("review_id", A.top_items(A.item_runs(F.regexp_extract_all(F.lower(text_or_empty("text")), F.lit(KEYWORD_RE), 0)), k).alias("keywords"))


def sentiment_label(df: DataFrame, positive: Sequence[str], negative: Sequence[str]) -> DataFrame:
    low = F.lower(F.col("text"))
    pos, neg = (F.size(substring_hits(low, terms)) > 0 for terms in (positive, negative))
    label = F.when(F.col("text").isNull(), "neutral").when(pos, "positive").when(neg, "negative").otherwise("neutral")
    return df.select("review_id", label.alias("sentiment"))


def keyword_matches(df: DataFrame, terms: Sequence[str], min_terms: int = 2) -> DataFrame:
    """Reviews using at least ``min_terms`` distinct phrases as whole words in text or title."""
    terms = sorted(set(terms))
    found = F.concat(*(term_counts(F.lower(text_or_empty(c)), terms) for c in ("text", "title")))
    x = df.select("review_id", found.alias("_f"))
    matched = F.array_sort(F.array_distinct(F.transform("_f", lambda h: h["term"])))
    return x.select("review_id", matched.alias("matched_terms"), total_count(F.col("_f")).alias("hits")).filter(F.size("matched_terms") >= min_terms)


def total_count(found: Column) -> Column:
    return F.aggregate(found, F.lit(0).cast("long"), lambda total, h: total + h["n"])


def lexicon_term_hits(df: DataFrame, table: Sequence[dict]) -> DataFrame:
    """One row per review and lexicon term it contains, with the review's capped content score."""
    entries = F.from_json(F.lit(json.dumps(list(table))), "array<struct<term:string,category:string,severity:string,weight:double>>")
    hits = A.let(F.lower(text_or_empty("text")), lambda text: F.filter(entries, lambda e: text.contains(e["term"])))
    x = df.select("review_id", hits.alias("_h")).filter(F.size("_h") > 0)
    score = F.least(F.lit(1.0), F.aggregate("_h", F.lit(0.0), lambda acc, h: acc + h["weight"]))
    x = x.withColumn("content_score", score).select("review_id", F.explode("_h").alias("h"), "content_score")
    return x.select("review_id", "h.term", "h.category", "h.severity", "h.weight", "content_score")


MESSENGERS = ("whatsapp", "telegram", "instagram", "facebook")


def contact_hit(phrases: Sequence[str]) -> tuple[Column, Column]:
    """Kind and text of the first hit among spam phrases, a URL, a messenger handle with a phone number, an e-mail address."""
    low = F.lower(text_or_empty("text"))
    phrase = F.get(substring_hits(low, sorted(set(phrases))), F.lit(0))

    def first(pattern: str, *needed: str) -> Column:
        """The first match, searched for only in texts that contain one of the ``needed`` strings."""
        return F.when(reduce(or_, (low.contains(part) for part in needed)), F.regexp_extract(low, pattern, 0)).otherwise("")

    url = first(r"(?U)https?://\S+", "://")
    messenger = first(rf"(?U)\b(?:{'|'.join(MESSENGERS)})\s*\d{{10,}}\b", *MESSENGERS)
    email = first(r"(?U)\b[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\b", "@")
    kind = (
        F.when(phrase.isNotNull(), "phrase").when(url != "", "url").when(messenger != "", "messenger").when(email != "", "email")
    )
    hit = F.when(phrase.isNotNull(), phrase).when(url != "", url).when(messenger != "", messenger).when(email != "", email)
    return kind, hit


def contact_spam(df: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Reviews with spam phrases or ways of contact, and the first hit."""
    kind, hit = contact_hit(phrases)
    return df.select("review_id", kind.alias("hit_kind"), hit.alias("hit")).filter(F.col("hit_kind").isNotNull())


LINK_RE = r"(?iU)(?:https?://|www\.)\S+"


def link_list(text: Column) -> Column:
    """Links as written: runs of non-space starting at http(s):// or www., trailing .,!?) removed."""
    t = text_or_empty(text)
    raw = F.when(t.contains("://") | F.lower(t).contains("www."), F.regexp_extract_all(t, F.lit(LINK_RE), 0)).otherwise(F.array().cast("array<string>"))
    return F.transform(raw, lambda s: F.regexp_replace(s, r"[.,!?)]+$", ""))


def external_links(df: DataFrame, spam_above: int = 2) -> DataFrame:
    """Distinct links per review, their count, and link spam (more than two http(s) links)."""
    x = df.select("review_id", link_list(F.col("text")).alias("_l"))
    http = F.size(F.filter("_l", lambda s: F.lower(s).startswith("http://") | F.lower(s).startswith("https://")))
    out = x.select(
        "review_id", F.array_distinct("_l").alias("links"), F.size("_l").alias("link_count"), (http > spam_above).alias("is_link_spam")
    )
    return out.filter(F.col("link_count") > 0)


def character_entropy() -> Column:
    """Shannon entropy of the text's lower-cased characters.

    The characters are sorted and joined again, so that one regular expression finds each run of equal ones.
    """
    chars = F.array_join(F.sort_array(F.split(F.lower(text_or_empty("text")), "")), "")

    def entropy(chars: Column) -> Column:
        counts = F.transform(F.regexp_extract_all(chars, F.lit(r"(?s)(.)\1*"), 0), F.length)
        shares = A.let(F.length(chars).cast("double"), lambda total: F.transform(counts, lambda n: n / total))
        return F.aggregate(shares, F.lit(0.0), lambda acc, share: acc - share * F.log2(share))

    return A.let(chars, entropy)


def low_entropy(df: DataFrame, bits: float = 3.0) -> DataFrame:
    """Shannon entropy of the lower-cased characters; low below ``bits``."""
    return df.select("review_id", character_entropy().alias("entropy")).withColumn("is_low", F.col("entropy") < bits)


def style_flags() -> Column:
    """Writing-style flags: length, shouting, punctuation runs, exclamations, character runs, stop words only."""
    t = text_or_empty("text")
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    counts = F.struct(
        tokens("text").alias("tokens"), F.length(t).alias("length"), count_of_class(t, r"\P{Lu}").alias("upper"), count_of_class(t, r"\P{L}").alias("letters"),
    )

    def flags(x: Column) -> Column:
        nt, length, upper, letters = F.size(x["tokens"]), x["length"], x["upper"], x["letters"]
        found = [
            ((nt >= 1) & (nt <= 7), "short_review"),
            (nt > 400, "long_review"),
            ((upper > length * 0.4) & (length > 20), "caps_share"),
            ((letters > 0) & (upper > letters * 0.5) & (length > 20), "caps_letters"),
            (t.rlike(r"[!?.]{3,}|[!?. ]{2,}[!?. ]{2,}"), "punctuation_run"),
            (count_char(t, "!") > 5, "exclamations"),
            (t.rlike(r"(?s)(.)\1{3,}"), "char_run"),
            (length < 15, "tiny_text"),
            ((nt >= 1) & (nt <= 4) & F.forall(x["tokens"], lambda w: F.array_contains(stop, w)), "only_stop_words"),
        ]
        return F.array_compact(F.array(*[F.when(c, F.lit(n)) for c, n in found]))

    return A.let(counts, flags)


def style_anomalies(df: DataFrame) -> DataFrame:
    """Reviews of unusual writing style, with their flags."""
    return df.select("review_id", style_flags().alias("flags")).filter(F.size("flags") > 0)


def sentiment_counts(toks: Column, positive: Sequence[str], negative: Sequence[str]) -> Column:
    """struct<p, n>: how many tokens are positive and how many negative."""
    def count(found: Column, terms: Sequence[str]) -> Column:
        return F.size(F.filter(found, lambda x: x.isin(sorted(set(terms)))))

    found = F.filter(toks, lambda x: x.isin(sorted({*positive, *negative})))
    return A.let(found, lambda f: F.struct(count(f, positive).alias("p"), count(f, negative).alias("n")))


def single_tokens(terms: Sequence[str]) -> list[str]:
    import re

    return sorted({t for t in terms if re.fullmatch(r"\w+", t)})


def extreme_sentiment(df: DataFrame, positive: Sequence[str], negative: Sequence[str], cut: float = 0.7) -> DataFrame:
    """Reviews whose sentiment words are overwhelmingly positive or negative."""
    x = df.select("review_id", sentiment_counts(tokens("text"), single_tokens(positive), single_tokens(negative)).alias("_c"))
    x = x.select("review_id", F.col("_c.p").alias("pos_count"), F.col("_c.n").alias("neg_count"))
    tot = F.col("pos_count") + F.col("neg_count")
    ratio = F.when(tot > 0, (F.col("pos_count") - F.col("neg_count")) / tot)
    x = x.withColumn("ratio", ratio).withColumn("confidence", F.abs("ratio"))
    return x.filter(F.col("confidence") >= cut)


def mismatch() -> tuple[Column, Column]:
    """Reasons and points for text too thin for its rating, or a title with no text and an extreme rating."""
    nw = F.size(words("text"))
    r = F.col("rating")
    title_ok = F.coalesce(blank_to_null("title").isNotNull(), F.lit(False))
    rules = [
        ((nw >= 1) & (nw <= 9) & (r <= 2), "thin_negative", 20),
        ((nw >= 1) & (nw <= 9) & (r >= 4), "thin_positive", 15),
        (title_ok & (nw == 0) & r.isin(1, 5), "title_only", 25),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(n)) for c, n, _ in rules]))
    points = sum((F.when(F.coalesce(c, F.lit(False)), p).otherwise(0) for c, _, p in rules), F.lit(0))
    return reasons, points.cast("int")


def rating_text_mismatch(df: DataFrame) -> DataFrame:
    """Reviews whose text does not fit their rating, with reasons and points."""
    reasons, points = mismatch()
    return df.select("review_id", reasons.alias("reasons"), points.alias("points")).filter(F.col("points") > 0)


def _any_whole_word(low: Column, terms: Sequence[str]) -> Column:
    return F.size(term_counts(low, sorted(set(terms)))) > 0


def moderate_content(df: DataFrame, spam: Sequence[str], hate: Sequence[str], illegal: Sequence[str],
                     positive: Sequence[str], negative: Sequence[str], cut: float = 0.7) -> DataFrame:
    """Ordered moderation reasons: spam, hate, very negative, illegal, gibberish."""
    t = text_or_empty("text")
    low = F.lower(t)
    counts = sentiment_counts(tokens("text"), single_tokens(positive), single_tokens(negative))
    very_negative = A.let(counts, lambda c: (c["p"] + c["n"] > 0) & ((c["p"] - c["n"]) / (c["p"] + c["n"]) <= -cut))
    gibberish = (F.size(words("text")) < 10) & ~t.rlike(r"(?U)\w\w")
    reasons = F.array_compact(F.array(
        F.when(_any_whole_word(low, spam), F.lit("spam")),
        F.when(_any_whole_word(low, hate), F.lit("hate")),
        F.when(very_negative, F.lit("very_negative")),
        F.when(_any_whole_word(low, illegal), F.lit("illegal")),
        F.when(gibberish, F.lit("gibberish")),
    ))
    out = df.select("review_id", reasons.alias("reasons")).filter(F.size("reasons") > 0)
    return out.withColumn("reason_text", F.array_join("reasons", ", "))


def keyword_stuffing(df: DataFrame, terms: Sequence[str], hits: int = 5, density: float = 0.15) -> DataFrame:
    """Whole-word spam-term hits: at least ``hits``, or a share of the words of at least ``density``."""
    x = df.select("review_id", term_counts(F.lower(text_or_empty("text")), sorted(set(terms))).alias("_f"), F.size(words("text")).alias("total_words"))
    x = x.select("review_id", total_count(F.col("_f")).cast("int").alias("keyword_count"), "total_words", F.transform("_f", lambda h: h["term"]).alias("found_terms"))
    x = x.withColumn("density", F.col("keyword_count") / F.col("total_words"))
    return x.filter(stuffed(F.col("keyword_count"), F.col("total_words"), hits, density)).select("review_id", "keyword_count", "total_words", "density", "found_terms")


def stuffed(count: Column, total: Column, hits: int, density: float) -> Column:
    """Whether ``count`` keywords among ``total`` words are too many, compared without rounding."""
    num, den = _ratio(density)
    return (total > 0) & ((count >= hits) | (count * den >= total * num))


def keyword_share(terms: Sequence[str], preset: str = "substring") -> Column:
    """Whether spam terms make up too much of the text, by one of the usual limits.

    ``substring``: hits anywhere above 5 % of the words; ``word``: whole-word
    hits of at least 30 %; ``single``: one term alone above 5 % of the words
    that are no stop words; ``named``: spam terms and words of ``product_name``
    together above 30 %, in texts of 50 words and more.
    """
    low, terms = F.lower(text_or_empty("text")), sorted(set(terms))
    total = F.size(words("text"))
    if preset == "single":
        stop = F.array(*[F.lit(w) for w in STOP_WORDS])
        total = F.size(F.filter(tokens("text"), lambda t: ~F.array_contains(stop, t)))
        most = F.coalesce(F.array_max(F.transform(term_counts(low, terms), lambda h: h["n"])), F.lit(0))
        return (total > 0) & (most * 20 > total)
    count = total_count(term_counts(low, terms, "substring" if preset == "substring" else "word"))
    if preset == "substring":
        return (total > 0) & (count * 20 > total)
    if preset == "word":
        return (total > 0) & (count * 10 >= total * 3)
    if preset == "named":
        named = A.let(tokens("product_name"), lambda name: F.size(F.filter(tokens("text"), lambda t: F.array_contains(name, t))))
        return (total >= 50) & ((count + named) * 10 > total * 3)
    raise ValueError(f"unknown keyword share {preset!r}")


def _ratio(x: float) -> tuple[int, int]:
    from fractions import Fraction

    f = Fraction(str(x)).limit_denominator(10_000)
    return f.numerator, f.denominator


def repeated_word(n: int = 3, skip: Sequence[str] = ("the", "and")) -> Column:
    """The first content word (longer than 2, not skipped) occurring at least n times."""
    return A.first_repeated(F.filter(tokens("text", 3), lambda t: ~t.isin(list(skip))), n)


def repeated_words(df: DataFrame, n: int = 3, skip: Sequence[str] = ("the", "and")) -> DataFrame:
    """Reviews that repeat a content word at least n times, with the first such word."""
    x = df.select("review_id", repeated_word(n, skip).alias("_b")).filter(F.col("_b").isNotNull())
    conf = F.least(F.lit(1.0), (F.col("_b.n") - n + 1) / F.lit(5.0))
    return x.select("review_id", F.col("_b.v").alias("word"), F.col("_b.n").cast("int").alias("word_count"), conf.alias("confidence"))


def repeated_phrase(lo: int = 3, n: int = 2) -> Column:
    """The first phrase of ``lo`` words that starts at n or more places."""
    clean = F.regexp_replace(F.lower(text_or_empty("text")), ASCII_PUNCT_RE, "")
    split = F.filter(F.split(clean, r"(?U)\s+"), lambda p: p != "")
    return A.first_repeated(A.ngrams(split, lo), n)


def repeated_phrases(df: DataFrame, lo: int = 3, hi: int = 5, n: int = 2, score: float = 0.25) -> DataFrame:
    """The shortest repeated phrase of lo..hi words, earliest first start; its number of starts.

    Only phrases of ``lo`` words need to be examined: when a longer phrase
    starts at n or more positions, its first ``lo`` words start at those same
    positions, so a phrase of ``lo`` words repeats as well and, being
    shorter, wins. ``hi`` therefore never changes the result (for hi >= lo).
    """
    x = df.select("review_id", repeated_phrase(lo, n).alias("_b")).filter(F.col("_b").isNotNull())
    return x.select(
        "review_id", F.col("_b.v").alias("phrase"), F.lit(lo).cast("int").alias("phrase_words"),
        F.col("_b.n").cast("int").alias("occurrences"), F.lit(score).alias("score"),
    )


def weighted_patterns(df: DataFrame, praise: Sequence[str], commercial: Sequence[str], criticism: Sequence[str]) -> DataFrame:
    """Weighted text patterns summed: generic praise, a word three times running, commercial terms, criticism."""
    low = F.lower(text_or_empty("text"))
    commercial_hits = F.size(substring_hits(low, sorted(set(commercial))))
    pats = [
        (F.size(substring_hits(low, praise)) > 0, "generic_praise", 0.6),
        (low.rlike(r"(?U)\b(\w+)\s+\1\s+\1\b"), "word_run", 0.7),
        (commercial_hits >= 2, "commercial", 0.9),
        (F.size(substring_hits(low, criticism)) > 0, "generic_criticism", 0.5),
    ]
    names = F.array_compact(F.array(*[F.when(c, F.lit(nm)) for c, nm, _ in pats]))
    score = F.lit(0.0)
    for c, _, wgt in pats:
        score = score + F.when(c, F.lit(wgt)).otherwise(F.lit(0.0))
    return df.select("review_id", names.alias("patterns"), score.alias("score")).filter(F.col("score") > 0)


def fingerprints(df: DataFrame) -> DataFrame:
    """SHA-256 of the IP and of the normalized content (text and title, letters and digits only)."""
    parts = F.concat_ws(" ", blank_or_none("text"), blank_or_none("title"))
    norm = F.lower(parts)
    norm = F.regexp_replace(norm, r"(?U)[^\p{L}\p{Nd}\s]", "")
    norm = F.array_join(F.filter(F.split(norm, r"(?U)\s+"), lambda p: p != ""), " ")
    ip = F.when(F.coalesce(F.col("ip"), F.lit("")) == "", F.lit(None)).otherwise(F.col("ip"))
    return df.select(
        "review_id",
        sha256_hex(ip).alias("ip_hash"),
        F.when(norm != "", sha256_hex(norm)).alias("content_hash"),
        F.length(norm).alias("content_length"),
    )


def blank_or_none(c: str) -> Column:
    return F.when(F.coalesce(F.col(c), F.lit("")) == "", F.lit(None)).otherwise(F.col(c))


def _first_match(rules: list[tuple[Column, str]]) -> Column:
    out = None
    for cond, name in rules:
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def fake_positive(df: DataFrame, praise: Sequence[str]) -> DataFrame:
    """Five-star reviews likely faked: very new accounts, or short generic praise from fairly new ones.

    Expects ``account_age_days`` (null never fires)."""
    low = F.lower(text_or_empty("text"))
    age = F.col("account_age_days")
    five = F.col("rating") == 5
    short = F.size(words("text")) < 15
    reason = _first_match([
        (five & (age < 30), "new_account_five_star"),
        (five & short & (F.size(substring_hits(low, praise)) > 0) & (age < 60), "short_generic_praise"),
    ])
    return df.select("review_id", "reviewer_id", reason.alias("reason"), "account_age_days").filter(F.col("reason").isNotNull())


def fake_negative(df: DataFrame, criticism: Sequence[str]) -> DataFrame:
    """One-star reviews likely faked: new accounts hitting a competitor's product, or short generic criticism.

    Expects ``account_age_days`` and a boolean ``is_competitor``."""
    low = F.lower(text_or_empty("text"))
    age = F.col("account_age_days")
    one = F.col("rating") == 1
    short = F.size(words("text")) < 15
    reason = _first_match([
        (one & (age < 30) & F.coalesce(F.col("is_competitor"), F.lit(False)), "new_account_competitor"),
        (one & short & (F.size(substring_hits(low, criticism)) > 0) & (age < 60), "short_generic_criticism"),
    ])
    return df.select("review_id", "reviewer_id", reason.alias("reason"), "account_age_days").filter(F.col("reason").isNotNull())
