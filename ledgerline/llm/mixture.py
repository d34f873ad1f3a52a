"""Mix sources to target weights, repeating small sources a bounded number of times.

Targets follow from water-filling: every source gets its weighted share of the
whole, sources that would be repeated more often than allowed are held at that
bound, and what they leave is shared among the others by weight.  Whole
repetitions take every document of a source; the remaining fraction takes
documents in a seeded order until the target is met.

The seeded order is a hash, cut into buckets.  Only sums per source and bucket
are ever sorted, so a source of any size is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources import materialize

#: How often a document may be used.
MAX_EPOCHS = 3
#: Steps of the seeded order in which a source can be cut: a target is met to this fraction of the source.
BUCKETS = 4096
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between white space; 0 without text."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def seeded_bucket(doc_id: Column, text: Column, seed: int, buckets: int = BUCKETS) -> Column:
    """A place in the seeded order; rows that agree in id and text share it."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id, text), F.lit(buckets))


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """``weight`` for each row of ``sources``: the weights in turn, by the sources' code points, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.array(*map(F.lit, weights))[place % len(weights)])


def fill_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``target`` for each row of ``sources`` (``source``, ``amount``, ``weight``); targets add up to all amounts.

    Sources are taken in the order in which they reach their bound.  The level
    that the rest would share grows as long as sources are held, and falls
    beyond, so its highest value is the final one.  There is one row per
    source here, which is why one task can sort them.
    """
    bound = F.col("amount") * F.lit(float(max_epochs))
    by_level = Window.orderBy(F.try_divide(bound, F.col("weight")), F.col("source").asc_nulls_last())
    held = F.coalesce(F.sum(bound).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = sources.withColumn("level", (F.sum("amount").over(everything) - held) / open_weight)
    highest = F.max("level").over(everything)
    return level.withColumn("target", F.least(bound, highest * F.col("weight"))).drop("level")


def plan_mixture(
    sizes: DataFrame, weights: tuple[int, ...] = (1,), max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """How often to take the documents of each source.

    ``sizes`` has ``source``, ``size`` and ``bucket`` (from
    :func:`seeded_bucket`) for each document.  Returns ``source``,
    ``source_size``, ``target``, ``whole`` and ``cut``: documents are taken
    ``whole`` times, and once more if their bucket is below ``cut``.  Sources
    without any size are not taken.  A null source is a source like others.
    """
    sums = materialize(sizes.groupBy("source", "bucket").agg(F.sum("size").alias("size")), "bucket-sizes")
    sources = cyclic_weights(sums.groupBy("source").agg(F.sum("size").alias("amount")), weights)
    targets = fill_targets(sources, max_epochs).withColumn("epochs", F.coalesce(F.try_divide("target", "amount"), F.lit(0.0)))
    targets = targets.withColumn("whole", F.least(F.floor("epochs"), F.lit(int(max_epochs))))
    targets = targets.withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("amount"), F.lit(0.0)))
    reached = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    steps = sums.select("source", (F.col("bucket") + 1).alias("cut"), reached.alias("reached"))
    steps = steps.union(sums.select("source", F.lit(0).cast("bigint"), F.lit(0).cast("bigint")).distinct())
    near = steps.withColumnRenamed("source", "own").join(targets, F.col("own").eqNullSafe(F.col("source")))
    # Fully repeated sources have nothing left to take.
    cut = F.min_by("cut", F.struct(F.abs(F.col("reached") - F.col("rest")), "cut"))
    plan = near.groupBy("source", F.col("amount").alias("source_size"), "target", "whole").agg(cut.alias("cut"))
    plan = plan.withColumn("cut", F.when(F.col("whole") < F.lit(max_epochs), F.col("cut")).otherwise(0))
    return materialize(plan, "mixture")


def repetitions() -> Column:
    """How often a document with a plan's columns and its own ``bucket`` is taken."""
    return F.col("whole") + (F.col("bucket") < F.col("cut")).cast("bigint")


def mix_sources(
    documents: DataFrame,
    weights: tuple[int, ...] = (1,),
    max_epochs: float = MAX_EPOCHS,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """The documents of a mixture, each as often as it is taken, with their own columns.

    Sizes are words.  Documents without words are taken as often as others.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc")
    bucket = seeded_bucket(F.col(f"`{doc_id}`"), F.col(f"`{text}`"), seed).alias("bucket")
    name = F.col(f"`{source}`")
    plan = plan_mixture(documents.select(name.alias("source"), word_count(F.col(f"`{text}`")).alias("size"), bucket), weights, max_epochs)
    rows = documents.select(own, bucket, name.alias("own")).join(plan, F.col("own").eqNullSafe(F.col("source")))
    return rows.filter(repetitions() > 0).select("doc", F.explode(F.sequence(F.lit(1), repetitions())).alias("epoch")).select("doc.*")
