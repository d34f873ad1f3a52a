"""Identify languages with hyperdimensional profiles of letter trigrams.

Each letter has a random vector of +1 and -1.  A trigram's vector binds those
of its letters by multiplication, rotated by their place, and a text's vector
is the sum over its trigrams.  A language's prototype is the sum of the unit
vectors of labelled texts; a text belongs to the language whose prototype has
the highest cosine with it.  Random vectors of this length are nearly
orthogonal, so the cosine follows how often two texts use the same trigrams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import slices

DIMENSIONS = 1024
#: Different labelled texts learned from, for each language; a prototype hardly moves beyond that.
ROWS_PER_LANGUAGE = 2_000
#: Languages that can be learned at once.
MAX_LANGUAGES = 1_000
UNKNOWN = "und"
_TEXTS, _TRIGRAMS = 256, 8192
#: Text bytes looked at together; every letter takes about 60 bytes of arrays meanwhile.
_SLICE_BYTES = 1 << 20


def _letter_vectors(letters: np.ndarray) -> np.ndarray:
    """One row of +1 and -1 for each letter; it depends on the letter alone.  0, no letter, has its own."""
    rows = [np.random.Generator(np.random.PCG64([7, int(c)])).integers(0, 2, DIMENSIONS) for c in letters]
    return np.array(rows, np.float32) * 2 - 1


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each letter of the texts: its text and a code of the trigram around it; and the letters that codes refer to."""
    points = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "replace"), np.uint32)
    seen = np.zeros(0x110000, bool)
    seen[points] = True
    lower = {int(c): ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in np.flatnonzero(seen)}
    letters = np.array(sorted({0, *lower.values()}))
    index = np.zeros(0x110000, np.int32)
    index[list(lower)] = np.searchsorted(letters, list(lower.values()))
    codes = index[points].astype(np.int64)
    centre = np.flatnonzero(codes)
    starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(centre, starts)))
    n = len(letters)
    return text, (codes[centre - 1] * n + codes[centre]) * n + codes[centre + 1], letters


def text_vectors(texts: list[str]) -> np.ndarray:
    """A unit vector for each text; zeros for a text without letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    text, codes, letters = _trigrams(texts)
    vectors, n = _letter_vectors(letters), len(letters)
    if n**3 <= 1 << 24:
        seen = np.zeros(n**3, bool)
        seen[codes] = True
        distinct = np.flatnonzero(seen)
        place = np.zeros(n**3, np.int32)
        place[distinct] = np.arange(len(distinct))
        column = place[codes]
    else:
        distinct, column = np.unique(codes, return_inverse=True)
    bounds = np.searchsorted(text, np.arange(0, len(texts) + _TEXTS, _TEXTS))
    for low in range(0, len(distinct), _TRIGRAMS):
        part = distinct[low : low + _TRIGRAMS]
        bound = (
            np.roll(vectors, 2, axis=1)[part // n**2] * np.roll(vectors, 1, axis=1)[part // n % n] * vectors[part % n]
        )
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            rows = out[i * _TEXTS : (i + 1) * _TEXTS]
            own = column[a:b] - low
            cell = (text[a:b] - i * _TEXTS) * len(part) + own
            if len(distinct) > _TRIGRAMS:
                cell = cell[(own >= 0) & (own < len(part))]
            counts = np.bincount(cell, minlength=len(rows) * len(part)).reshape(len(rows), len(part))
            rows += counts.astype(np.float32) @ bound
    norm = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, norm, out=out, where=norm > 0)


def _sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in slices(batch, "text", _SLICE_BYTES):
            langs = np.array(part.column("lang").to_pylist(), object)
            vectors = text_vectors(part.column("text").to_pylist())
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
    for lang, total in sums.items():
        yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "place": np.arange(DIMENSIONS), "value": total})


def learn_prototypes(
    labelled: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE
) -> dict[str, np.ndarray]:
    """A unit prototype for each language of ``labelled``.

    Rows without text or language are left out, and equal texts of a language
    count once.  Of each language about ``rows_per_language`` texts are used,
    picked by their hash; the result is bounded by :data:`MAX_LANGUAGES`
    prototypes.
    """
    rows = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang"))
    rows = rows.filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = rows.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r.lang, min(1.0, rows_per_language / r["count"]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sums = (
        rows.filter(draw < share[F.col("lang")])
        .select("text", "lang")
        .distinct()
        .mapInArrow(_sum_vectors, "lang string, place bigint, value double")
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
    )
    found: dict[str, np.ndarray] = {}
    for r in sums.toLocalIterator():
        found.setdefault(r.lang, np.zeros(DIMENSIONS))[r.place] = r.value
    return {k: v / np.linalg.norm(v) for k, v in sorted(found.items()) if np.linalg.norm(v) > 0}


def _compare(prototypes: dict[str, np.ndarray]):
    names = np.array([*prototypes, UNKNOWN], object)
    matrix = np.array([*prototypes.values()], np.float32).reshape(len(prototypes), DIMENSIONS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                vectors = text_vectors([t or "" for t in part.column("text").to_pylist()])
                cosines = np.column_stack([vectors @ matrix.T, np.full(len(vectors), -2, np.float32)])
                best = np.where(vectors.any(axis=1), cosines.argmax(axis=1), len(names) - 1)
                score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(names[best], pa.string()), pa.array(score)],
                    ["doc", "lang_pred", "score"],
                )

    return compare


def identify(documents: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text", keep: Column | None = None) -> DataFrame:
    """The language of every document and the cosine with its prototype, 0 to 1.

    Returns ``doc`` (the document's row, or ``keep`` in its place),
    ``lang_pred`` and ``score``.  A document without text or letters is
    ``und`` with score 0, as is every document where no language was learned.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]) if keep is None else keep
    rows = documents.select(row.alias("doc"), F.col(f"`{text}`").alias("text"))
    doc_type = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(_compare(prototypes), f"doc {doc_type}, lang_pred string, score double")
