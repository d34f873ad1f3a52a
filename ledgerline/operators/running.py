"""Running totals of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_running_totals(
    rows: DataFrame, group: str, block: str, order: Sequence[Column], totals: dict[str, Column], attributes: DataFrame | None = None
) -> DataFrame:
    """Add the sums of ``totals`` over each group's rows up to and including the current one.

    Rows are ordered by ``block`` and then by ``order``, which must tell them
    apart.  Blocks are summed first, so a group is spread over as many tasks as
    it has blocks.  A missing group or block is one like others.

    The columns of ``attributes``, which has at most one row per group, are added
    too.  They are looked up for blocks, of which there are fewer than rows.
    """
    # In a struct, a null equals another one in plain joins.
    place = F.struct(group, block).alias("_place")
    sums = rows.groupBy(group, block).agg(*[F.sum(c).alias(f"_{name}") for name, c in totals.items()])
    earlier = Window.partitionBy(group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(place, *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in totals])
    if attributes is not None:
        added = [c for c in attributes.columns if c != group]
        known = attributes.select(F.col(group).alias("_group"), *added)
        sums = sums.join(known, F.col(f"_place.{group}").eqNullSafe(F.col("_group")), "left").drop("_group")
    within = Window.partitionBy("_place").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.withColumn("_place", place).join(sums, "_place")
    running = {name: F.col(f"_{name}") + F.sum(c).over(within) for name, c in totals.items()}
    return joined.withColumns(running).drop("_place", *[f"_{name}" for name in totals])
