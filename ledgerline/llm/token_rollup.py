"""Keep token totals up to date while documents are added, changed and removed.

Totals are sums of signed entries: a new document adds its count, a removed one
subtracts what was counted for it, and a changed one does both.  A batch is
counted once, however often it is committed: its entries are written under a
name of their own, and take effect with a commit record that is written last.
Entries without a record, from a run that broke off, and those of all but the
first record of a batch are ignored.  Files are only ever added.

Entries are stored in buckets of documents, so that a batch reads only those
buckets that hold its own documents.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerline.sources import materialize

#: How byte-level vocabularies of this family cut text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DIMENSIONS = ("source", "lang", "tokenizer")
#: Parts of the stored entries that a batch can leave unread.
BUCKETS = 64
#: White space as the pattern knows it, in runs that are too long for its look-ahead.
_LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
_ENTRY = "bucket int, batch string, attempt string, doc_id bigint, source string, lang string, tokenizer string, docs bigint, tokens bigint"
_TOTAL = "batch string, attempt string, source string, lang string, tokenizer string, docs bigint, tokens bigint"
_COMMIT = "batch string, attempt string"


class _Encoder:
    """Counts the tokens of texts with any length of white space."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.gaps = tiktoken.Encoding("gaps", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def count(self, text: str) -> int:
        """The number of tokens, as if the whole text was encoded at once.

        The pattern takes white space up to the last character before a word as
        one piece, so long runs are cut there and encoded as such pieces.
        """
        tokens = begin = 0
        for gap in _LONG_GAP.finditer(text):
            end = gap.end() if gap.end() == len(text) else gap.end() - 1
            tokens += len(self.words.encode_ordinary(text[begin : gap.start()])) + len(self.gaps.encode_ordinary(text[gap.start() : end]))
            begin = end
        return tokens + len(self.words.encode_ordinary(text[begin:]))


def _count(ranks_file: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(ranks_file)
        for batch in batches:
            counts = [encoder.count(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(counts, pa.int64())], ["doc", "tokens"])

    return count


def count_tokens(documents: DataFrame, keep: list[str], text: str = "text", tokenizer: str = "byte_bpe_50k", folder: str | None = None) -> DataFrame:
    """The columns ``keep``, ``tokenizer`` and ``tokens``, the tokens of the whole text; 0 without text.

    ``folder`` holds the vocabulary ``<tokenizer>.tiktoken`` on every machine;
    it defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{tokenizer}.tiktoken")
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), F.col(f"`{text}`").alias("text"))
    counted = rows.mapInArrow(_count(path), f"doc {rows.schema['doc'].dataType.simpleString()}, tokens bigint")
    return counted.select("doc.*", F.lit(tokenizer).alias("tokenizer"), "tokens")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _committed(spark: SparkSession, root: str, table: str, schema: str, wanted: Column | None = None) -> DataFrame:
    first = _read(spark, f"{root}/commits", _COMMIT).groupBy("batch").agg(F.min("attempt").alias("attempt"))
    rows = _read(spark, f"{root}/{table}", schema)
    return (rows if wanted is None else rows.filter(wanted)).join(first, ["batch", "attempt"])


def _bucket() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)).cast("int").alias("bucket")


def commit_batch(spark: SparkSession, root: str, batch: str, counted: DataFrame, removed: DataFrame | None = None) -> bool:
    """Add one batch to the rollup under ``root``; False if it was committed before.

    ``counted`` has ``doc_id``, the :data:`DIMENSIONS` and ``tokens``.  All its
    rows for a document and tokenizer together replace what was counted for
    them.  ``removed`` has the ``doc_id`` of documents that are gone.  Documents
    without an id are counted, but cannot be replaced or removed.
    """
    if not _read(spark, f"{root}/commits", _COMMIT).filter(F.col("batch") == batch).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    counted = materialize(counted.select("doc_id", *DIMENSIONS, "tokens"), "token-counts")
    replaced = counted.select("doc_id", "tokenizer").distinct()
    documents = replaced.select("doc_id") if removed is None else replaced.select("doc_id").union(removed.select("doc_id"))
    buckets = [r[0] for r in documents.select(_bucket()).distinct().collect()]
    known = _committed(spark, root, "entries", _ENTRY, F.col("bucket").isin(buckets)).drop("bucket")
    touched = known.join(replaced, ["doc_id", "tokenizer"], "left_semi")
    if removed is not None:
        gone = removed.select("doc_id").distinct()
        rest = known.join(replaced, ["doc_id", "tokenizer"], "left_anti")
        touched = touched.select(*known.columns).union(rest.join(gone, "doc_id", "left_semi").select(*known.columns))
    reversed_ = touched.select("doc_id", *DIMENSIONS, (-F.col("docs")).alias("docs"), (-F.col("tokens")).alias("tokens"))
    added = counted.select("doc_id", *DIMENSIONS, F.lit(1).cast("bigint").alias("docs"), "tokens")
    name = [F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")]
    signed = reversed_.union(added).groupBy("doc_id", *DIMENSIONS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    signed = signed.select(*name, "*", _bucket()).repartition(min(len(buckets), BUCKETS) or 1, "bucket")
    signed.write.mode("append").partitionBy("bucket").parquet(f"{root}/entries")
    own = _read(spark, f"{root}/entries", _ENTRY).filter(F.col("attempt") == attempt)
    totals = own.groupBy("batch", "attempt", *DIMENSIONS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    totals.write.mode("append").parquet(f"{root}/totals")
    spark.range(1).select(*name).write.mode("append").parquet(f"{root}/commits")
    return True


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer; groups that became empty are left out."""
    totals = _committed(spark, root, "totals", _TOTAL).groupBy(*DIMENSIONS)
    return totals.agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).filter("docs <> 0")
