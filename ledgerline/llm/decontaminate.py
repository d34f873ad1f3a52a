"""Find and remove benchmark passages that leaked into a training corpus.

Every task turns the documents it reads into a suffix array: the positions of
their words, sorted by the words that follow.  Each suffix of each benchmark
item is then looked up by binary search, which yields all places where it
occurs; neighbouring places are joined to the longest verbatim matches.  Work
per task is bounded by a slice of a few megabytes of text, and no document
leaves its task, so copies of one passage in many documents cost no shuffle.

Suffixes that leave the benchmark's vocabulary too early cannot match and are
left out of the array, which keeps it small on a clean corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import WORD_BYTES, slices, split_words
from ledgerline.sources import materialize

#: Verbatim runs of this many words count as leaked.
MATCH_WORDS = 10
#: Bytes of benchmark text that tasks hold at a time; a larger benchmark takes more passes, each stored.
BLOCK_BYTES = 16 << 20
#: Matches expanded at a time within a task.
_STEP = 2_000_000

MATCHES_TYPE = "array<struct<start: bigint, n_words: bigint, item_id: string, item_start: bigint>>"


class Queries(NamedTuple):
    """The suffixes of some benchmark items, as word codes of the items' common vocabulary."""

    vocabulary: np.ndarray
    codes: np.ndarray
    ids: list[str]
    item: np.ndarray
    offset: np.ndarray
    length: np.ndarray


def benchmark_suffixes(ids: list[str], texts: list[str], match_words: int) -> Queries:
    """All suffixes long enough to match; an item of fewer words than asked matches as a whole."""
    words = split_words(pa.array(texts, pa.large_string()), WORD_BYTES)
    counts = np.diff(words.first)
    vocabulary, codes = np.unique(words.hashes, return_inverse=True)
    item = np.repeat(np.arange(len(ids)), counts)
    offset = np.arange(len(codes)) - words.first[item]
    length = np.minimum(counts, match_words)[item]
    room = offset + length <= counts[item]
    # Suffix i begins at word i; those without room keep their words for the others.
    return Queries(vocabulary, codes + 1, ids, item, offset, np.where(room, length, 0))


def _keys(codes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` words from each position as byte strings that sort like the words' codes."""
    rows = np.ascontiguousarray(codes[at[:, None] + np.arange(length)], dtype=">u4")
    return rows.view(f"S{4 * length}").ravel()


def _occurrences(codes: np.ndarray, end: np.ndarray, q: Queries) -> Iterator[tuple[np.ndarray, ...]]:
    """(position, item, offset in item, length) of each place where a suffix's first words stand."""
    outside = np.concatenate(([0], np.cumsum(codes == 0)))
    at = np.arange(len(codes))
    for length in np.unique(q.length[q.length > 0]):
        stop = np.minimum(at + length, len(codes))
        suffixes = at[(at + length <= end) & (outside[stop] == outside[at])]
        if not len(suffixes):
            continue
        keys = _keys(codes, suffixes, length)
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        wanted = np.flatnonzero(q.length == length)
        sought = _keys(q.codes, wanted, length)
        low, high = np.searchsorted(keys, sought, "left"), np.searchsorted(keys, sought, "right")
        hit = np.flatnonzero(high > low)
        wanted, low, n = wanted[hit], low[hit], (high - low)[hit]
        # A step ends between items, so that no match is cut.
        total, start = np.cumsum(n), 0
        while start < len(wanted):
            until = int(np.searchsorted(total, (total[start - 1] if start else 0) + _STEP, "right"))
            until = max(until, start + 1)
            while until < len(wanted) and q.item[wanted[until]] == q.item[wanted[until - 1]]:
                until += 1
            part = slice(start, until)
            query = np.repeat(wanted[part], n[part])
            within = np.arange(len(query)) - np.repeat(np.cumsum(n[part]) - n[part], n[part])
            yield suffixes[np.repeat(low[part], n[part]) + within], q.item[query], q.offset[query], length
            start = until


def longest_matches(texts: pa.Array, q: Queries) -> tuple[np.ndarray, list[list[dict]]]:
    """Words per text, and each text's longest verbatim matches with the benchmark items."""
    words = split_words(texts, WORD_BYTES)
    counts = np.diff(words.first)
    found: list[list[dict]] = [[] for _ in counts]
    if not len(words.hashes) or not len(q.vocabulary):
        return counts, found
    near = np.minimum(np.searchsorted(q.vocabulary, words.hashes), len(q.vocabulary) - 1)
    codes = np.where(q.vocabulary[near] == words.hashes, near + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    for at, item, offset, length in _occurrences(codes, words.first[text + 1], q):
        # Places that follow one another in both the text and the item are one match.
        order = np.lexsort((at, at - offset, item))
        at, item, offset = at[order], item[order], offset[order]
        new = np.ones(len(at), bool)
        new[1:] = (
            (item[1:] != item[:-1]) | (at[1:] != at[:-1] + 1) | (offset[1:] != offset[:-1] + 1) | (text[at[1:]] != text[at[:-1]])
        )
        begins = np.flatnonzero(new)
        sizes = np.diff(np.append(begins, len(at))) + length - 1
        for a, i, o, size in zip(at[begins].tolist(), item[begins].tolist(), offset[begins].tolist(), sizes.tolist(), strict=True):
            t = text[a]
            found[t].append({"start": a - int(words.first[t]), "n_words": size, "item_id": q.ids[i], "item_start": o})
    return counts, found


_MATCH = pa.struct([("start", pa.int64()), ("n_words", pa.int64()), ("item_id", pa.string()), ("item_start", pa.int64())])


def _search(text_field: str, q: Queries):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("doc").field(text_field)
            at = 0
            for part in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
                counts, found = longest_matches(part.column(0), q)
                rows = batch.slice(at, part.num_rows)
                earlier = rows.column("matches").to_pylist()
                both = [[*a, *b] for a, b in zip(earlier, found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc"), pa.array(counts, pa.int64()), pa.array(both, pa.list_(_MATCH))],
                    ["doc", "n_words", "matches"],
                )
                at += part.num_rows

    return search


def _blocks(benchmark: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[tuple[list[str], list[str]]]:
    """The benchmark's items in blocks of bounded size, one at a time; an empty block if there are none."""
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text"))
    items = items.filter("id IS NOT NULL AND text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-total // block_bytes))
    for k in range(n):
        part = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == k) if n > 1 else items
        rows = part.collect()
        yield [r.id for r in rows], [r.text for r in rows]


def find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    match_words: int = MATCH_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Longest verbatim matches of every document with the benchmark.

    Words are runs of letters, digits and characters beyond ASCII, compared
    without regard to the case of A-Z.  A match has at least ``match_words``
    words, or is a whole item of fewer.  Returns ``doc`` (the document's row,
    whatever its columns are called), ``n_words`` and ``matches``: start and
    length in words, the item, and the start within the item.

    Documents without text have no words and no matches.  Items without an id
    or words match nothing.  Repeated rows each get their own result.
    """
    found = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast(MATCHES_TYPE).alias("matches"),
    )
    schema = found.schema
    blocks = _blocks(benchmark, item_id, item_text, block_bytes)
    for i, (ids, texts) in enumerate(blocks):
        if i:
            # Lets go of the block before, which would stay in the plan and in every task.
            found = materialize(found, "matches")
        found = found.mapInArrow(_search(text, benchmark_suffixes(ids, texts, match_words)), schema)
    return found


def hit_words(matches: Column) -> Column:
    """Number of a document's words that lie in any of its matches."""
    start = F.struct(F.lit(0).cast("bigint").alias("hit"), F.lit(0).cast("bigint").alias("upto"))

    def add(done: Column, m: Column) -> Column:
        end = m["start"] + m["n_words"]
        return F.struct(
            (done["hit"] + F.greatest(end - F.greatest(m["start"], done["upto"]), F.lit(0))).alias("hit"),
            F.greatest(end, done["upto"]).alias("upto"),
        )

    return F.aggregate(F.array_sort(matches), start, add, lambda done: done["hit"])


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without any match, with their own columns; options as in :func:`find_matches`."""
    return find_matches(documents, benchmark, **options).filter(F.size("matches") == 0).select("doc.*")
