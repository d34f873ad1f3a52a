"""Connected components of an edge table, computed by joins alone.

Each round replaces edges by edges to smaller neighbours (alternating between
larger and smaller neighbours of every node) until each component is a star
around its smallest node.  Rounds are stored in the shared checkpoint folder;
the number of rounds grows with the logarithm of a component's diameter, and a
node with very many neighbours is only ever reduced to a minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources import materialize


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour."""
    near = edges.select("a", "b")
    if larger:
        near = near.union(edges.select("b", "a"))  # else only b < a, as stored
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = near.join(least, "a")
    if larger:
        linked = linked.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return linked.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its component's smallest node) for all nodes that are not smallest.

    ``edges`` has two comparable columns; direction, repeats, loops and nulls
    in them do not matter.  Nodes that are missing from the result are the
    smallest of their component, or have no edge at all.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    stars = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter((a != b)).distinct()
    before = None
    while True:
        stars = materialize(stars, "edges")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        stars = _to_smallest(_to_smallest(stars, larger=True), larger=False)
