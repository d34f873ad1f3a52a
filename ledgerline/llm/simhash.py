"""Fingerprints that differ in few bits where texts differ little, and a search for near ones.

Each distinct word of a text votes on every bit of the fingerprint by its own
hash.  Longer words weigh more, as they say more about a text, and repeated ones
weigh more by the logarithm of their number.  Sums are whole numbers, so that a
text has the same fingerprint on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import U64, WORD_BYTES, mix, random_odd, slices, split_words

#: A fingerprint is an array of this many 64-bit numbers.
PARTS = 4
BITS = 64 * PARTS
#: Bits in which near fingerprints may differ.
RADIUS = 7
#: Tasks that share one very common block of bits.
_SPREAD = 8
#: Words and texts whose votes are counted together.
_VOTES, _VOTERS = 4096, 48
_SEEDS = random_odd(PARTS, 41)


def fingerprint_texts(texts: pa.Array) -> np.ndarray:
    """The fingerprint of each text, one row of :data:`PARTS` numbers; 0 without words."""
    words = split_words(texts, WORD_BYTES)
    counts = np.diff(words.first)
    length = np.minimum(words.ends - words.starts, 15).astype(U64)
    packed = np.repeat(np.arange(len(counts), dtype=U64), counts) << U64(48) | (words.hashes >> U64(20)) << U64(4) | length
    packed, times = np.unique(packed, return_counts=True)
    text = (packed >> U64(48)).astype(np.int64)
    weight = (packed & U64(15)).astype(np.int32) * np.frexp(times)[1].astype(np.int32)
    votes = np.zeros((len(counts), BITS), np.int64)
    at = 0
    while at < len(packed):
        end = min(at + _VOTES, int(np.searchsorted(text, text[at] + _VOTERS)))
        rows = text[at:end] - text[at]
        weights = np.zeros((rows[-1] + 1, end - at), np.float32)
        weights[rows, np.arange(end - at)] = weight[at:end]
        hashes = mix((packed[at:end, None] & U64((1 << 48) - 1)) * _SEEDS)
        ayes = np.unpackbits(hashes.view(np.uint8), axis=1).astype(np.float32)
        # Sums of so few small whole numbers are exact in any order.
        votes[text[at] : text[at] + len(weights)] += (2 * (weights @ ayes) - weights.sum(axis=1, keepdims=True)).astype(np.int64)
        at = end
    return np.packbits(votes > 0, axis=1).view(">i8").astype(np.int64)


def _fingerprint(columns: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, columns[0]):
                prints = [fingerprint_texts(part.column(c)).ravel() for c in columns]
                ends = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * PARTS)
                arrays = [pa.ListArray.from_arrays(ends, pa.array(p)) for p in prints]
                yield pa.RecordBatch.from_arrays([part.column("doc"), *arrays], ["doc", *columns])

    return run


def fingerprint_documents(documents: DataFrame, keep: Sequence[str], texts: Sequence[str] = ("text",)) -> DataFrame:
    """``doc``, a struct of the columns ``keep``, and the fingerprint of each of the columns ``texts`` under its name.

    Texts without words, and null, have a fingerprint of zeros.
    """
    doc = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc")
    rows = documents.select(doc, *[F.col(f"`{c}`") for c in texts])
    kinds = ", ".join(f"`{c}` array<bigint>" for c in texts)
    return rows.mapInArrow(_fingerprint(texts), f"doc {rows.schema['doc'].dataType.simpleString()}, {kinds}")


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as text."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda part: F.lpad(F.hex(part), 16, "0")), ""))


def distance(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(1, PARTS)), F.bit_count(a[0].bitwiseXOR(b[0])))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits: 1 for equal fingerprints, about a half for unrelated texts."""
    return 1 - distance(a, b) / BITS


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of a query and a fingerprint that differ in at most ``radius`` bits.

    Both tables have distinct arrays in ``fingerprint``; the columns of the
    second are returned behind ``query``, with ``distance``.  Fingerprints are
    cut into more blocks than bits may differ, so near ones agree in a whole
    block.  There is one table for each block, and a pair counts in the first
    table that has it.
    """
    per_part = -(-(radius + 1) // PARTS)
    width = 64 // per_part

    def block(fingerprint: Column, i: int) -> Column:
        moved = F.shiftrightunsigned(fingerprint[i // per_part], i % per_part * width)
        return moved if per_part == 1 else moved.bitwiseAND(F.lit((1 << width) - 1))

    def tables(fingerprint: str) -> Column:
        return F.posexplode(F.array(*[block(F.col(fingerprint), i) for i in range(per_part * PARTS)])).alias("table", "block")

    share = F.pmod(F.xxhash64("fingerprint"), F.lit(_SPREAD)).cast("int").alias("share")
    stored = fingerprints.select("*", share, tables("fingerprint"))
    asked = queries.select(F.col("fingerprint").alias("query"), tables("fingerprint"))
    asked = asked.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    found = asked.join(stored, ["table", "block", "share"])
    q, f = F.col("query"), F.col("fingerprint")
    found = found.withColumn("distance", distance(q, f)).filter(F.col("distance") <= radius)
    for i in range(per_part * PARTS - 1):
        found = found.filter((F.col("table") <= i) | (block(q, i) != block(f, i)))
    return found.select("query", *fingerprints.columns, "distance")
