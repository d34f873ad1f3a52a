"""Vectorised words, shingles and hashes of Arrow text batches.

The helpers work on the UTF-8 bytes of a batch, so that Python tasks touch no
single word in a loop.  A text's words are runs of word bytes; which bytes
count is given by a table, :data:`WORD_BYTES` (letters, digits and everything
beyond ASCII) or :data:`SPACED_BYTES` (everything but white space).  A-Z are
lower-cased before hashing.

Hashes are 64 bits wide and the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BYTE = np.arange(256, dtype=np.uint8)
_UPPER = (_BYTE >= 0x41) & (_BYTE <= 0x5A)
_LOWER = np.where(_UPPER, _BYTE + 32, _BYTE).astype(np.uint8)

SPACED_BYTES = ~((_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D)))
WORD_BYTES = (
    ((_BYTE >= 0x30) & (_BYTE <= 0x39)) | _UPPER | ((_BYTE >= 0x61) & (_BYTE <= 0x7A)) | (_BYTE >= 0x80)
)


#: Letters and everything beyond ASCII.
LETTER_BYTES = _UPPER | ((_BYTE >= 0x61) & (_BYTE <= 0x7A)) | (_BYTE >= 0x80)


def random_odd(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit multipliers, the same for the same seed."""
    draw = np.random.Generator(np.random.PCG64(seed)).integers(0, 2**63, n, dtype=np.uint64)
    return draw * U64(2) + U64(1)


_BYTE_VALUE = random_odd(256, 11)
_LOWER_VALUE = _BYTE_VALUE[_LOWER]
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 2**64)
#: Bytes hashed at a time; longer only where one word is longer.
_PIECE = 1 << 20
#: Text bytes that one step of a task holds as arrays.
SLICE_BYTES = 8 << 20
SLICE_ROWS = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value's entropy over all 64 bits."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(29))) * U64(0xA0761D6478BD642F)
    return x ^ (x >> U64(32))


def slices(batch: pa.RecordBatch, column: int | str = 0, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of bounded text size; a longer text stands alone."""
    if not batch.num_rows:
        return
    sizes = text_bytes(batch.column(column))[1]
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(sizes, sizes[start] + size, side="right")) - 1
        end = min(max(end, start + 1), start + SLICE_ROWS - 1, batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins; the last entry is the end."""
    texts = texts.fill_null("") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """Words of a batch in order; those of text i are ``first[i]`` up to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


_power_tables: list[np.ndarray] = [np.ones(1, U64), np.ones(1, U64)]


def _powers(n: int) -> list[np.ndarray]:
    if len(_power_tables[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            table = np.full(n, base, U64)
            table[0] = 1
            _power_tables[i] = np.cumprod(table)
    return _power_tables


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One hash for each byte run, from cumulative polynomial sums over ``data``."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64))


def split_words(texts: pa.Array, table: np.ndarray, lower: bool = True) -> Words:
    """The words of every text, with byte positions and hashes."""
    data, offsets = text_bytes(texts)
    values = _LOWER_VALUE if lower else _BYTE_VALUE
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    at, piece = 0, _PIECE
    while at < len(data):
        part = data[at : at + piece]
        inside = table[part]
        breaks = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, at + len(part))] - at
        if at + len(part) < len(data):
            # End behind the last separator or where a text begins, never inside a word.
            gaps = np.flatnonzero(~inside)
            end = max(gaps[-1] + 1 if len(gaps) else 0, breaks[-1] if len(breaks) else 0)
            if not end:
                piece *= 2
                continue
            part, inside, breaks = part[:end], inside[:end], breaks[breaks < end]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        opens[breaks] = inside[breaks]
        before = breaks[breaks > 0] - 1
        closes[before] = inside[before]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        found.append((run_hashes(part, starts, ends, values), starts + at, ends + at))
        at, piece = at + len(part), _PIECE
    none = np.zeros(0, np.int64)
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (none.astype(U64), none, none)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def split_strings(texts: pa.Array, table: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """The words of every text as strings with A-Z lower-cased, and the number of each one's text."""
    data, offsets = text_bytes(texts)
    inside = table[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    breaks = offsets[:-1][np.diff(offsets) > 0]
    opens[breaks] = inside[breaks]
    starts = np.flatnonzero(opens)
    letters = _LOWER[data[inside]]
    # Each word begins behind all letters before it.
    begins = np.flatnonzero(opens[inside])
    ends = np.append(begins, len(letters)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(letters))
    return words, np.searchsorted(offsets, starts, side="right") - 1


class Sets(NamedTuple):
    """Distinct shingles of each text, as sorted 48-bit hashes; text i has ``first[i]`` up to ``first[i + 1]``."""

    values: np.ndarray
    first: np.ndarray


_SET_BITS = U64(48)


def shingle_sets(texts: pa.Array, size: int) -> Sets:
    """Distinct runs of ``size`` words per text; a shorter text has its whole word sequence as one.

    White space separates words and A-Z are lower-cased.  A text without words
    has an empty set.  Takes at most :data:`SLICE_ROWS` texts at a time.
    """
    words = split_words(texts, SPACED_BYTES)
    counts = np.diff(words.first)
    weights = random_odd(size, 23)
    total = len(words.hashes)
    joined = np.zeros(total, U64)
    for i, w in enumerate(weights):
        # Words past a short text's end are masked below.
        joined[: max(total - i, 0)] += words.hashes[i:] * w
    text = np.repeat(np.arange(len(counts)), counts)
    whole = np.arange(total) + size <= words.first[text + 1]
    short = np.flatnonzero((counts > 0) & (counts < size))
    for i in short:
        own = words.hashes[words.first[i] : words.first[i + 1]]
        joined[words.first[i]] = (own * weights[: len(own)]).sum(dtype=U64) + U64(len(own))
    whole[words.first[short]] = True
    packed = (text[whole].astype(U64) << _SET_BITS) | (mix(joined[whole]) >> U64(16))
    packed.sort()
    if len(packed):
        packed = packed[np.concatenate(([True], packed[1:] != packed[:-1]))]
    first = np.searchsorted(packed, np.arange(len(counts) + 1, dtype=U64) << _SET_BITS)
    return Sets(packed & U64((1 << 48) - 1), first)
