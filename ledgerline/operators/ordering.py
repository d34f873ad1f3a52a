"""Order-dependent operators: keep the first row per key, mark repeated keys,
and number rows without gaps.

These are built so that a single hot key (for instance a NULL key, or one very
large customer) never lands whole in one task:

* the first row per key is a ``min`` aggregate over a struct led by the
  stored position, which Spark combines partially on the map side before
  the shuffle;
* key repeat counts are a ``count`` aggregate joined back on the key, and the
  joined side has one row per key, so adaptive skew-join splitting applies;
* gapless numbering range-partitions the rows, stores each with its partition
  and place there, and adds per-partition offsets from a table whose size
  is the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.sinks import materialize

_COPIES = "_copies"


def first_per_key(df: DataFrame, keys: Sequence[str], order: str = "_ord") -> DataFrame:
    """The first row of every key value in ``order``; NULL keys form one group.

    Every column of the surviving row is kept unchanged, ``order`` included.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    # The order column leads the struct and is unique, so the smallest struct
    # is the first row; struct comparison never looks past it.
    packed = F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_first")
    return (
        df.groupBy(*keys)
        .agg(packed)
        .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [order, *rest]])
        .select(*df.columns)
    )


def key_counts(df: DataFrame, keys: Sequence[str], name: str = _COPIES) -> DataFrame:
    """Number of rows per key value (NULL keys form one group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def with_key_count(df: DataFrame, keys: Sequence[str], name: str = _COPIES) -> DataFrame:
    """``df`` with the number of rows sharing each row's key; NULL keys count together."""
    keys = list(keys)
    counts = key_counts(df, keys, name)
    counts = counts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], name)
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(counts[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return df.join(counts, cond, "inner").drop(*[f"_k_{k}" for k in keys])


def semi_join_null_safe(
    child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, unique: bool = False
) -> DataFrame:
    """Rows of ``child`` whose key equals some ``parent`` key; a NULL matches a NULL.

    ``unique`` says that ``parent`` has one row per key, which saves a shuffle of its keys.
    """
    p = parent.select(F.col(parent_key).alias("_parent_key"))
    p = p if unique else p.distinct()
    return child.join(p, child[child_key].eqNullSafe(p["_parent_key"]), "left_semi")


def anti_join_null_safe(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose key equals no ``parent`` key; a NULL matches a NULL."""
    p = parent.select(F.col(parent_key).alias("_parent_key")).distinct()
    return child.join(p, child[child_key].eqNullSafe(p["_parent_key"]), "left_anti")


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1..n without gaps in ``order``, computed in parallel.

    ``order`` must be a total order (end it with a unique tie-breaker).  The
    input is stored first, because range partitioning reads it twice (once, and
    then only the columns of ``order``, to sample boundaries).  Rows are then range-partitioned and sorted
    on ``order``; each row's position inside its partition is taken from
    ``monotonically_increasing_id``.  That result is stored too, so the
    partition contents are fixed, then each partition's offset comes from the
    running sum of partition sizes, a table with one row per partition that is
    broadcast.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (
        materialize(df, "unranked")
        .repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33),
        )
    )
    ranged = materialize(ranged, "ranked")
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_pos") + F.lit(1))
        .drop("_part", "_pos", "_offset")
    )
