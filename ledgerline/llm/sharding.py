"""Cut a corpus into shards that all have its mixture of sources.

Within each source documents get a rank in a seeded order.  Sorting all
documents by rank over size of their source interleaves the sources in
proportion, so that any stretch of the result, and hence every shard, has the
mixture of the whole.

Neither a source nor the corpus is ever sorted in one task.  Ranks are counted
within buckets of a bounded number of rows and moved by what lies before; how
many documents lie before a fraction follows from the sources' sizes alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources import materialize

ROWS_PER_BUCKET = 50_000
MIN_BUCKETS = 256


def interleave_shards(
    documents: DataFrame,
    shards: int,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """``doc`` (the document's row), ``shard`` from 0 and ``slot``, its gapless place in the shard.

    Shards differ by one document at most.  Documents without a source form a
    source of their own; of repeated rows each gets a slot.
    """
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"),
        F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`").cast("string")), F.lit("")).alias("source"),
        F.xxhash64(F.lit(seed), F.col(f"`{doc_id}`"), F.col(f"`{text}`")).alias("draw"),
    )
    n = max(MIN_BUCKETS, documents.count() // ROWS_PER_BUCKET)
    # The draw's high bits choose the bucket, so buckets and places within them are one order.
    rows = rows.withColumn("bucket", F.shiftrightunsigned("draw", 32) * n / F.lit(2.0**32)).withColumn("bucket", F.floor("bucket"))
    counts = materialize(rows.groupBy("source", "bucket").agg(F.count("*").alias("rows")), "bucket-counts")
    before = F.coalesce(
        F.sum("rows").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    starts = counts.select("source", "bucket", before.alias("before"), F.sum("rows").over(Window.partitionBy("source")).alias("total"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("source", "bucket").orderBy("draw"))
    ranked = rows.join(materialize(starts, "bucket-starts"), ["source", "bucket"]).withColumn("rank", rank)
    # Rank r of a source of t documents stands at (2r - 1) / 2t of the whole, in one of n steps.
    ranked = ranked.withColumn("step", F.expr(f"((2 * rank - 1) * {n}) div (2 * total)"))
    sizes = counts.groupBy("source").agg(F.sum("rows").alias("total"))
    steps = sizes.select("total", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("step"))
    steps = steps.groupBy("step").agg(
        F.sum(F.expr(f"(2 * total * step + {n - 1}) div {2 * n}")).alias("earlier"), F.sum("total").alias("all")
    )
    within = F.row_number().over(Window.partitionBy("step").orderBy((2 * F.col("rank") - 1) / F.col("total"), "source", "draw"))
    placed = ranked.join(materialize(steps, "steps"), "step").withColumn("place", F.col("earlier") + within - 1)
    placed = placed.withColumn("shard", F.expr(f"(place * {shards}) div all"))
    slot = F.expr(f"place - (shard * all + {shards - 1}) div {shards}")
    return placed.select("doc", F.col("shard").cast("int").alias("shard"), slot.alias("slot"))
