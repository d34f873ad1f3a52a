"""Filter documents by quality rules whose cutoffs have a proven risk.

Each rule measures a ratio and rejects documents above a cutoff.  Cutoffs come
from labelled documents: a cutoff is proven in a stratum if an exact binomial
test shows that it rejects at most a given share of the good documents there.
A rule's cutoffs are tested from the mildest to the strictest, and the first
failure ends the sequence, so that a wrong cutoff can only be chosen if the first
wrong one passes.  The test's level is therefore divided by rules and strata
alone, and with the stated confidence every chosen cutoff keeps its promise at
once.  Strata whose number of labels cannot prove any cutoff are not tested.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile
from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import SPACED_BYTES, U64, mix, random_odd, slices, split_words, text_bytes
from ledgerline.sources import materialize

#: Share of a stratum's good documents that all rules together may reject, and the chance that a promise fails.
MAX_FALSE_REJECTION = 0.02
FAILURE_CHANCE = 0.05
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Strata whose cutoffs are sent to every task; beyond it they are joined by a shuffle.
BROADCAST_STRATA = 10_000

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
#: Rule: numerator, denominator and its cutoffs, strictest first.
RULES: dict[str, tuple[str, str, tuple[float, ...]]] = {
    "repeated_words": ("n_repeat_words", "n_words", (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4)),
    "repeated_lines": ("n_dup_lines", "n_lines", (0.02, 0.05, 0.1, 0.2, 0.3, 0.5)),
    "symbols": ("n_symbols", "n_words", (0.01, 0.02, 0.05, 0.1, 0.2, 0.5)),
    "long_words": ("word_chars", "n_words", (6.0, 7.0, 8.0, 9.0, 10.0, 12.0, 15.0)),
}

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_NOT_NEWLINE = np.arange(256) != 0x0A
_HIGH = U64(48)


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of each text, over its whole length."""
    data, offsets = text_bytes(texts)

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[at])

    words = split_words(texts, SPACED_BYTES, lower=False)
    inside = SPACED_BYTES[data]
    counts = np.diff(words.first)
    text = np.repeat(np.arange(len(counts)), counts)
    # Windows of three words, sorted so that equal ones of a text meet.
    window = np.flatnonzero(np.arange(len(text)) + 3 <= words.first[text + 1])
    joined = sum((words.hashes[window + i] * w for i, w in enumerate(random_odd(3, 43))), np.zeros(len(window), U64))
    packed = (text[window].astype(U64) << _HIGH) | (mix(joined) >> U64(16))
    order = np.argsort(packed)
    same = packed[order[1:]] == packed[order[:-1]]
    again = np.zeros(len(text) + 2, bool)
    again[window[order[1:][same]]] = True
    again[window[order[:-1][same]]] = True
    covered = again[:-2] | np.concatenate(([False], again[:-3])) | np.concatenate(([False, False], again[:-4]))
    lines = split_words(texts, _NOT_NEWLINE, lower=False)
    sums = np.concatenate(([0], np.cumsum(inside)))
    line_text = np.repeat(np.arange(len(counts)), np.diff(lines.first))
    filled = sums[lines.ends] > sums[lines.starts]
    own = (line_text[filled].astype(U64) << _HIGH) | (lines.hashes[filled] >> U64(16))
    n_lines = np.bincount(line_text[filled], minlength=len(counts))
    distinct = np.bincount((np.unique(own) >> _HIGH).astype(np.int64), minlength=len(counts))
    return {
        "n_words": counts,
        "word_chars": per_text(inside & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": per_text(_SYMBOLS[data], offsets),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - distinct,
        "n_repeat_words": per_text(covered, words.first),
    }


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found = measure_texts(part.column("text"))
            columns = [part.column("doc"), *(pa.array(found[m], pa.int64()) for m in MEASURES)]
            yield pa.RecordBatch.from_arrays(columns, ["doc", *MEASURES])


def measure(documents: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``doc`` (a struct of the columns ``keep``) and the measures of every document; all 0 without text."""
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), F.col(f"`{text}`").alias("text"))
    doc_type = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(_measure, f"doc {doc_type}, " + ", ".join(f"{m} bigint" for m in MEASURES))


def base_failed() -> Column:
    """Whether a measured document is too short or repeats itself too much, whatever the labels say."""
    return F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")


def _ratio(rule: str) -> Column:
    over, under, _ = RULES[rule]
    return F.coalesce(F.try_divide(F.col(over).cast("double"), F.col(under)), F.lit(0.0))


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X successes in n trials of chance p."""
    terms = (lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log1p(-p) for i in range(k + 1))
    return min(1.0, sum(map(exp, terms)))


def min_labels(max_false_rejection: float = MAX_FALSE_REJECTION, failure_chance: float = FAILURE_CHANCE, strata: int = 1) -> float:
    """Good documents that a stratum needs for any proof, when that many strata are tested."""
    return log(failure_chance / (strata * len(RULES))) / log1p(-max_false_rejection / len(RULES))


def _choose(strata: int, max_false_rejection: float, failure_chance: float):
    risk = max_false_rejection / len(RULES)
    level = failure_chance / (strata * len(RULES))

    def proven(n: int, rejected: int) -> bool:
        return rejected <= risk * n and binomial_tail(rejected, n, risk) <= level

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for row in batch.to_pylist():
                cuts = {"stratum": row["stratum"]}
                for rule, (_, _, cutoffs) in RULES.items():
                    mildest_first = reversed(list(zip(cutoffs, row[rule], strict=True)))
                    passed = list(takewhile(lambda cut, n=row["n"]: proven(n, cut[1]), mildest_first))
                    cuts[rule] = passed[-1][0] if passed else None
                chosen.append(cuts)
            yield pa.RecordBatch.from_pylist(
                chosen, pa.schema([("stratum", pa.string()), *((rule, pa.float64()) for rule in RULES)])
            )

    return choose


def choose_cutoffs(
    good: DataFrame,
    stratum: str = "stratum",
    max_false_rejection: float = MAX_FALSE_REJECTION,
    failure_chance: float = FAILURE_CHANCE,
) -> DataFrame:
    """The strictest proven cutoff of each rule per stratum, from measured documents that are known to be good.

    A rule's cutoff is null where none is proven.  A null stratum is one of its own.
    """
    counts = good.groupBy(F.col(f"`{stratum}`").cast("string").alias("stratum")).agg(
        F.count("*").alias("n"),
        *[
            F.array(*[F.sum((_ratio(rule) > c).cast("bigint")) for c in cutoffs]).alias(rule)
            for rule, (_, _, cutoffs) in RULES.items()
        ],
    )
    counts = materialize(counts, "label-counts")
    names = ", ".join(f"{rule} double" for rule in RULES)
    # The number of labels says nothing about the share rejected, so it may decide what is tested.
    testable = counts.filter(F.col("n") >= min_labels(max_false_rejection, failure_chance)).count()
    return counts.mapInArrow(_choose(max(testable, 1), max_false_rejection, failure_chance), f"stratum string, {names}")


def filter_by_rules(measured: DataFrame, labels: DataFrame, doc_id: str = "doc_id", stratum: str = "lang") -> DataFrame:
    """Measured documents with ``base_failed``, ``kept`` and ``n_cutoffs``, the number of rules with a cutoff in their stratum.

    ``measured`` comes from :func:`measure` with ``doc_id`` and ``stratum``
    kept.  ``labels`` has ``doc_id`` and ``good``; a document with several
    labels is good if all say so, and rows without an id are ignored.
    """
    stored = materialize(measured.withColumn("base_failed", base_failed()), "measures")
    good = labels.groupBy("doc_id").agg(F.min("good").alias("good")).filter("good")
    known = stored.filter("NOT base_failed").join(good.select("doc_id"), F.col(f"doc.{doc_id}") == good.doc_id)
    cutoffs = materialize(choose_cutoffs(known.withColumn("stratum", F.col(f"doc.{stratum}"))), "cutoffs")
    if cutoffs.count() <= BROADCAST_STRATA:
        cutoffs = F.broadcast(cutoffs)
    judged = stored.join(cutoffs, F.col(f"doc.{stratum}").cast("string").eqNullSafe(F.col("stratum")), "left")
    passed = ~F.col("base_failed")
    for rule in RULES:
        passed &= F.coalesce(_ratio(rule) <= F.col(rule), F.lit(True))
    n_cutoffs = sum((F.col(rule).isNotNull().cast("int") for rule in RULES), F.lit(0))
    return judged.select("doc", *MEASURES, "base_failed", passed.alias("kept"), n_cutoffs.alias("n_cutoffs"))
