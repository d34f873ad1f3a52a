"""Source comparison against a plain Python version of its definition."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerline.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def expected(rows, min_docs, top):
    """``rows`` are (text, lang, source)."""
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source, terms = lang or "", source or "", [lower(t) for t in TERM.findall(text or "")]
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    found = set()
    for lang, source in counts:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = [s for x, s in counts if x == lang]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def share(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 1) // total for t in kept}

        own, q = share(counts[lang, source]), share(whole)

        def apart(p, q, terms):
            return {t: (p[t] - q[t]) ** 2 // q[t] for t in terms}

        pairs = {s: sum(apart(own, share(counts[lang, s]), kept).values()) for s in sources if s != source}
        terms = apart(own, q, [t for t in kept if counts[lang, source][t] and own[t] > q[t]])
        for part, values, last in (("pair", pairs, len(pairs)), ("term", terms, top)):
            order = sorted(values.items(), key=lambda kv: (-kv[1], kv[0].encode()))
            found |= {(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(order[:last])}
    return found


SCHEMA = "text string, lang string, source string"


@pytest.mark.parametrize("digest_bits", [64, 5])
def test_equals_its_definition(spark, digest_bits):
    draw = random.Random(3)
    words = [f"{a}{b}" for a in ("Ab", "cé", "日本", "x") for b in "abcdefghijk"]
    rows = []
    for _ in range(150):
        text = draw.choice([" ", "-", "7", "\n"]).join(draw.choices(words, range(1, len(words) + 1), k=draw.randint(0, 25)))
        rows.append((text, draw.choice(["en", "de", None]), draw.choice(["a", "b", "c", "ü", None, ""])))
    rows += [(None, "en", "empty"), ("", "xx", "one"), ("only once", "xx", "two"), ("word " * 30_000, "en", "a")]
    result = source_divergence.compare_sources(spark.createDataFrame(rows, SCHEMA), top=9, digest_bits=digest_bits).collect()
    assert len(result) == len({tuple(r) for r in result})
    assert {tuple(r) for r in result} == expected(rows, 3, 9)


def test_no_documents(spark):
    assert source_divergence.compare_sources(spark.createDataFrame([], SCHEMA)).isEmpty()
