"""Plain-Python statements of the text jobs' rules, one review at a time, for comparison with the Spark jobs."""

from __future__ import annotations

import re

STOP = ("this", "is", "a", "an", "the", "i", "it", "to", "and", "for", "with", "my", "me", "you", "not", "of", "product", "review", "in")


def contact_spam(text, spam_terms):
    low = (text or "").lower()
    for t in sorted(spam_terms):
        if t in low:
            return "phrase", t
    m = re.search(r"https?://\S+", low)
    if m:
        return "url", m.group(0)
    m = re.search(r"\b(?:whatsapp|telegram|instagram|facebook)\s*\d{10,}\b", low)
    if m:
        return "messenger", m.group(0)
    m = re.search(r"\b[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\b", low)
    if m:
        return "email", m.group(0)
    return None


def external_links(text):
    raw = re.findall(r"(?i)(?:https?://|www\.)\S+", text or "")
    links = [re.sub(r"[.,!?)]+$", "", s) for s in raw]
    if not links:
        return None
    distinct = list(dict.fromkeys(links))
    http = sum(1 for s in links if s.lower().startswith(("http://", "https://")))
    return distinct, len(links), http > 2


def style_flags(text):
    t = text or ""
    toks = re.findall(r"\w+", t.lower())
    n = len(toks)
    length = len(t)
    upper = sum(1 for ch in t if ch.isupper())
    letters = sum(1 for ch in t if ch.isalpha())
    flags = []
    if 1 <= n <= 7:
        flags.append("short_review")
    if n > 400:
        flags.append("long_review")
    if upper > 0.4 * length and length > 20:
        flags.append("caps_share")
    if letters > 0 and upper > 0.5 * letters and length > 20:
        flags.append("caps_letters")
    if re.search(r"[!?.]{3,}|[!?. ]{2,}[!?. ]{2,}", t):
        flags.append("punctuation_run")
    if t.count("!") > 5:
        flags.append("exclamations")
    if re.search(r"(.)\1{3,}", t, re.DOTALL):
        flags.append("char_run")
    if length < 15:
        flags.append("tiny_text")
    if 1 <= n <= 4 and all(x in STOP for x in toks):
        flags.append("only_stop_words")
    return flags


def sentiment(text, positive, negative):
    if text is None:
        return "neutral"
    low = text.lower()
    if any(p in low for p in positive):
        return "positive"
    if any(n in low for n in negative):
        return "negative"
    return "neutral"


def keyword_matches(text, title, terms):
    matched, hits = [], 0
    for t in sorted(set(terms)):
        pat = r"(?<!\w)" + re.escape(t) + r"(?!\w)"
        c = len(re.findall(pat, (text or "").lower())) + len(re.findall(pat, (title or "").lower()))
        if c:
            matched.append(t)
            hits += c
    return (matched, hits) if len(matched) >= 2 else None


def rating_text_mismatch(text, title, rating):
    nw = len((text or "").split())
    reasons, points = [], 0
    if rating is None:
        return None
    if 1 <= nw <= 9 and rating <= 2:
        reasons.append("thin_negative")
        points += 20
    if 1 <= nw <= 9 and rating >= 4:
        reasons.append("thin_positive")
        points += 15
    if title is not None and title.strip() != "" and nw == 0 and rating in (1, 5):
        reasons.append("title_only")
        points += 25
    return (reasons, points) if points > 0 else None


def _whole(low, term):
    return len(re.findall(r"(?<!\w)" + re.escape(term) + r"(?!\w)", low))


def sentiment_counts(text, positive, negative):
    toks = re.findall(r"\w+", (text or "").lower())
    pos = {t for t in positive if re.fullmatch(r"\w+", t)}
    neg = {t for t in negative if re.fullmatch(r"\w+", t)}
    return sum(t in pos for t in toks), sum(t in neg for t in toks)


def extreme_sentiment(text, positive, negative):
    p, n = sentiment_counts(text, positive, negative)
    if p + n == 0:
        return None
    ratio = (p - n) / (p + n)
    return (p, n, round(ratio, 9)) if abs(ratio) >= 0.7 else None


def moderate(text, spam, hate, illegal, positive, negative):
    low = (text or "").lower()
    p, n = sentiment_counts(text, positive, negative)
    reasons = []
    if any(_whole(low, t) for t in spam):
        reasons.append("spam")
    if any(_whole(low, t) for t in hate):
        reasons.append("hate")
    if p + n > 0 and (p - n) / (p + n) <= -0.7:
        reasons.append("very_negative")
    if any(_whole(low, t) for t in illegal):
        reasons.append("illegal")
    if len((text or "").split()) < 10 and not re.search(r"\w\w", text or ""):
        reasons.append("gibberish")
    return reasons or None


def weighted_patterns(text, praise, commercial, criticism):
    low = (text or "").lower()
    found = []
    if any(t in low for t in praise):
        found.append(("generic_praise", 0.6))
    if re.search(r"\b(\w+)\s+\1\s+\1\b", low):
        found.append(("word_run", 0.7))
    if sum(1 for t in set(commercial) if t in low) >= 2:
        found.append(("commercial", 0.9))
    if any(t in low for t in criticism):
        found.append(("generic_criticism", 0.5))
    if not found:
        return None
    return [n for n, _ in found], round(sum(w for _, w in found), 9)


def keyword_stuffing(text, spam):
    low = (text or "").lower()
    counts = {t: _whole(low, t) for t in sorted(set(spam))}
    kc = sum(counts.values())
    tw = len((text or "").split())
    if tw == 0 or not (kc >= 5 or kc / tw >= 0.15):
        return None
    return kc, tw, [t for t, c in counts.items() if c > 0]


def _uni():
    import regex

    return regex


WS = r"\p{White_Space}"


def normalize(text):
    if text is None:
        return None
    rx = _uni()
    low = text.lower()

    def collapse(s):
        return rx.sub(rf"^{WS}+|{WS}+$", "", rx.sub(rf"{WS}+", " ", s))

    punct = "[" + re.escape("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~") + "]"
    no_pd = lambda s: rx.sub("[0-9]", "", rx.sub(punct, "", s))
    social = rx.sub(r"(?:https?://|www\.)\S*", "", low)
    social = rx.sub(r"[@#]\w+", "", social)
    social = rx.sub(r"[^\p{L}\p{White_Space}]", "", social)
    return (
        collapse(low), collapse(no_pd(rx.sub("<[^>]*>", "", low))), collapse(no_pd(low)), collapse(social),
        collapse(rx.sub(r"[^\p{L}\p{Nd}\p{White_Space}]", "", low)),
    )


def tokenize(text):
    rx = _uni()
    t = text or ""
    words = [w for w in rx.split(rf"{WS}+", t) if w != ""]
    toks = rx.findall(r"\w+", t.lower())
    content = [x for x in toks if rx.fullmatch(r"\p{Alphabetic}+", x) and x not in STOP]
    return words, toks, content


def features(text, rating):
    rx = _uni()
    t = text or ""
    n = len(t)
    low = t.lower()
    return (
        n, len([w for w in rx.split(rf"{WS}+", t) if w != ""]), len(rx.findall(r"\p{Lu}", t)),
        round(len(rx.findall(r"[.,!?;:]", t)) / (n if n else 1), 12), t.count("!"),
        "spam" in low, "free" in low, "gift" in low, rating if rating is not None else 0,
    )


def fingerprint(text, title, ip):
    import hashlib

    rx = _uni()
    parts = [p for p in (text, title) if p is not None and rx.sub(rf"{WS}", "", p) != ""]
    norm = rx.sub(r"[^\p{L}\p{Nd}\p{White_Space}]", "", " ".join(parts).lower())
    norm = " ".join(w for w in rx.split(rf"{WS}+", norm) if w)
    h = lambda s: hashlib.sha256(s.encode("utf-8")).hexdigest()
    return (h(ip) if ip not in (None, "") else None, h(norm) if norm else None, len(norm))
