"""Find credentials in texts and tell live-looking ones from widely copied examples.

Three patterns find candidates that always count: assigned passwords and
tokens, access key ids, and long hexadecimal runs.  Long mixed runs of letters
and digits are only secrets if few know them.  So the value of every candidate
is counted over the whole corpus, by distinct repositories and owners: a value
that many owners or repositories carry is a copied example, one that few of
both carry looks live.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources import materialize

#: Kinds in the order in which spans at the same place are listed.
KINDS = ("assign", "access", "hex", "opaque")
#: Those that always count; a value of another kind only if it looks live.
BASE_KINDS = KINDS[:3]
#: A value that more owners than this carry is a copied example.
MAX_OWNERS = 2
#: So is one in more repositories than this, even of a single owner.
MAX_REPOS = 10

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_MIXED = re.compile(r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])")

_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.int64())])
SPANS_TYPE = "array<struct<start: bigint, kind: int, end: bigint, value: bigint>>"


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of all candidates; positions are in code points, the end is exclusive."""
    found = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    known = sorted((start, end) for start, _, end, _ in found)
    at = covered = 0
    for m in _RUN.finditer(text):
        # Runs and known spans both come in order; a run overlaps one if any that begins before its end reaches into it.
        while at < len(known) and known[at][0] < m.end():
            covered = max(covered, known[at][1])
            at += 1
        if covered <= m.start() and _MIXED.match(m[0]):
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def _value_hash(value: str) -> int:
    return int.from_bytes(blake2b(value.encode(), digest_size=8).digest(), "big", signed=True)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        spans = [
            [{"start": s, "kind": k, "end": e, "value": _value_hash(v)} for s, k, e, v in candidates(t.as_py() or "")]
            for t in batch.column("text")
        ]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(range(row, row + len(spans)), pa.int64()),
                batch.column("doc"),
                batch.column("repo"),
                batch.column("owner"),
                pa.array(spans, pa.list_(_SPAN)),
            ],
            ["row", "doc", "repo", "owner", "spans"],
        )
        row += len(spans)


def scan_secrets(
    documents: DataFrame,
    keep: list[str],
    repo: str,
    owner: str,
    text: str = "text",
    max_owners: int = MAX_OWNERS,
    max_repos: int = MAX_REPOS,
) -> DataFrame:
    """All secrets of each document, with how widely their values are known.

    Returns ``doc`` (a struct of the columns ``keep``) and ``spans``, sorted by
    start and kind: ``start``, ``kind`` (place in :data:`KINDS`), ``end``,
    ``n_repos``, ``n_owners`` and ``live``.  A document without text has none.
    Repositories or owners that are null count as one.
    """
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"),
        F.xxhash64(F.col(f"`{repo}`")).alias("repo"),
        F.xxhash64(F.col(f"`{owner}`")).alias("owner"),
        F.col(f"`{text}`").alias("text"),
    )
    doc_type = rows.schema["doc"].dataType.simpleString()
    found = materialize(
        rows.mapInArrow(_scan, f"row bigint, doc {doc_type}, repo bigint, owner bigint, spans {SPANS_TYPE}"), "spans"
    )
    spans = found.select("row", "repo", "owner", F.explode("spans").alias("span"))
    # Distinct step by step, so that a value in very many documents is only ever counted.
    known = (
        spans.select("span.value", "owner", "repo")
        .distinct()
        .groupBy("value", "owner")
        .agg(F.count("*").alias("repos"))
        .groupBy("value")
        .agg(F.sum("repos").alias("n_repos"), F.count("*").alias("n_owners"))
    )
    judged = (
        spans.select("row", "span.*")
        .join(known, "value")
        .withColumn("live", (F.col("n_owners") <= max_owners) & (F.col("n_repos") <= max_repos))
        .filter((F.col("kind") < len(BASE_KINDS)) | F.col("live"))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "n_repos", "n_owners", "live"))).alias("spans"))
    )
    none = F.array().cast(judged.schema["spans"].dataType)
    return found.select("row", "doc").join(judged, "row", "left").select("doc", F.coalesce("spans", none).alias("spans"))
