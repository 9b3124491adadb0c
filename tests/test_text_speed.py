"""Text expressions that take short cuts give what their plain rules give."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from reviewlens.functions import arrays as A
from reviewlens.functions.text import tokens, words, wtrim
from reviewlens.operators import content as C

# Made-up texts for the test.
TEXTS = [
    "", " ", "a", "\n", "aab\n\n b", "😀😀 a 😀 b", "z" * 30_000, "The lamp, the lamp and a lamp", "this thisx xthis product products",
    "SHOUTING LOUDLY AT EVERYBODY HERE", "Ünlü ÇÇ éé!!!!!! ok", "see HTTPS://a.example! or WWW.b.example)", "WhatsApp 12345678901 or a.b@c.example",
]


def texts(spark):
    return spark.createDataFrame([(str(i), t) for i, t in enumerate(TEXTS)], "review_id string, text string")


def test_entropy_counts_every_character(spark):
    got = {r.review_id: r.entropy for r in C.low_entropy(texts(spark)).collect()}
    for i, t in enumerate(TEXTS):
        want = -sum(n / len(t) * math.log2(n / len(t)) for n in Counter(t.lower()).values())
        assert abs(got[str(i)] - want) < 1e-9


def test_trimming_covers_all_unicode_white_space(spark):
    x = spark.range(1, 0xD800).select(F.expr("decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE')").alias("c"))
    x = x.withColumn("padded", F.concat("c", F.lit("x"), "c", F.lit("y"), "c"))
    assert x.where(wtrim("padded") != F.regexp_replace("padded", r"(?U)^\s+|\s+$", "")).count() == 0
    assert x.where(wtrim("c") == "").count() == 25


def test_first_repeated_takes_the_earliest_item(spark):
    got = texts(spark).select("text", A.first_repeated(tokens("text"), 2).alias("r")).collect()
    for text, found in got:
        words = re.findall(r"\w+", text.lower())
        want = next(((i, w, words.count(w)) for i, w in enumerate(words) if words.count(w) > 1), None)
        assert (found and (found.p, found.v, found.n)) == want


def test_style_links_and_contacts(spark):
    kind, hit = C.contact_hit(["no such phrase"])
    rows = texts(spark).select(C.style_flags().alias("style"), C.link_list(F.col("text")).alias("links"), kind.alias("kind"), hit.alias("hit")).collect()
    assert {"caps_share", "caps_letters"} <= set(rows[9].style) and "exclamations" in rows[10].style and "char_run" in rows[6].style
    assert rows[11].links == ["HTTPS://a.example", "WWW.b.example"] and (rows[11].kind, rows[11].hit) == ("url", "https://a.example!")
    assert (rows[12].kind, rows[12].hit) == ("messenger", "whatsapp 12345678901")


def test_keywords_leave_out_stop_words_and_short_words(spark):
    got = {r.review_id: r.keywords for r in C.top_keywords(texts(spark)).collect()}
    assert got["7"] == ["lamp"] and got["8"] == ["thisx", "xthis", "products"] and got["0"] == []


def test_tokens_of_some_length_in_plain_and_other_letters(spark):
    rows = spark.createDataFrame([("An OLD_1 cat, a\tdog",), ("Ein été à Köln²",), (None,)], "text string")
    found = [(row[0], row[1]) for row in rows.select(tokens("text", 3), words("text")).collect()]
    assert found == [(["old_1", "cat", "dog"], ["An", "OLD_1", "cat,", "a", "dog"]), (["ein", "été", "köln"], ["Ein", "été", "à", "Köln²"]), ([], [])]
