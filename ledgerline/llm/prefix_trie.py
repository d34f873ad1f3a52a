"""The tree of shared beginnings of conversations, with totals for every node's subtree.

Conversations that begin with the same turns share a path from the root; each
distinct beginning is a node.  A node's key combines hashes of its turns and
their places, so keys of all beginnings come from one running aggregate.

Totals of subtrees are summed in bands of fixed height.  In a band every node
adds its own figures to the ancestors it has there.  The totals of nodes where a
band begins are then complete, and are added to their ancestors in the band
above.  So no node is repeated more often than a band is high, and there are as
many rounds as bands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources import materialize

#: Turns from one band to the next.
BAND_HEIGHT = 64
#: Parents with more than one in this many of all nodes as children are sent to every task; there are fewer than this.
_HOT_SHARE = 10_000


def _root() -> Column:
    """The key of the empty beginning."""
    return F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))


def _beginnings(turns: DataFrame, height: int) -> DataFrame:
    """The node that each turn leads to: ``key``, ``depth``, ``above`` (ancestors up to where a band begins), ``last``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.char_length(text).alias("length"))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("depth", F.row_number().over(ordered))

    def running(turn: str) -> Column:
        return F.bit_xor(F.xxhash64("depth", turn)).over(so_far).alias(turn)

    rows = rows.withColumn("key", F.struct(running("a"), running("b")))
    before = F.collect_list("key").over(ordered.rowsBetween(-height, -1))
    in_band = (F.col("depth") - 1) % height + 1
    above = F.when(F.col("depth") <= height, F.concat(F.array(_root()), before)).otherwise(F.slice(before, -in_band, in_band))
    last = F.lead("depth").over(ordered).isNull()
    return rows.select("conv_id", "key", "depth", "length", above.alias("above"), last.alias("last"))


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids; rows come ordered by node and id."""
    at, digest = None, None

    def done() -> pa.RecordBatch:
        keys = pa.array([at], pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.RecordBatch.from_arrays([keys, pa.array([digest.hexdigest()])], ["key", "ends_sha256"])

    for batch in batches:
        for key, conv in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
            if key == at:
                digest.update(b",%d" % conv)
                continue
            if at is not None:
                yield done()
            at, digest = key, hashlib.sha256(b"%d" % conv)
    if at is not None:
        yield done()


def _subtree_totals(nodes: DataFrame, height: int, deepest: int) -> DataFrame:
    """``key``, ``n_leaves`` and ``saved_tokens`` over each node's subtree."""
    figures = ["n_leaves", "saved_tokens"]
    own = nodes.select("key", "depth", "above", F.col("n_children").isNull().cast("bigint").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    bands, complete = [], None
    for top in range(deepest // height * height, -1, -height):
        band = own.filter((F.col("depth") >= top) & (F.col("depth") < top + height))
        rising = band.filter(F.col("depth") > top).select("above", *figures)
        if complete is not None:
            rising = rising.union(complete)
        risen = rising.select(F.explode("above").alias("key"), *figures)
        totals = band.select("key", *figures).union(risen).groupBy("key").agg(*[F.sum(c).alias(c) for c in figures])
        totals = materialize(totals, "band-totals") if deepest >= height else totals
        bands.append(totals)
        complete = totals.join(own.filter(F.col("depth") == top).select("key", "above"), "key").select("above", *figures)
    return reduce(DataFrame.union, bands)


def _with_parents(nodes: DataFrame, n_nodes: int) -> DataFrame:
    """``key`` and the parent's ``conv_id`` as ``parent_conv_id``."""
    children = nodes.select("key", "parent").filter("parent IS NOT NULL")
    parents = nodes.filter("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    hot = F.col("n_children") > n_nodes // _HOT_SHARE + 100
    common = F.broadcast(parents.filter(hot).drop("n_children"))
    rest = children.join(common, "parent", "left_anti").join(parents.filter(~hot).drop("n_children"), "parent")
    return children.join(common, "parent").union(rest).select("key", "parent_conv_id")


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None, height: int = BAND_HEIGHT) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are taken
    in order, null first, and rows of one turn by a hash of role and text; null
    roles and texts are empty.  ``conversations`` may name further ``conv_id``
    that have no turns.  Without any conversation there are no rows.

    Returns ``conv_id`` (the smallest of the conversations that begin so),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (characters that need not be stored again, over the
    subtree) and ``ends_sha256``, the digest of the ids of conversations that
    end there.
    """
    begun = materialize(_beginnings(turns, height), "beginnings")
    ids = begun.filter("depth = 1").select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        silent = conversations.select("conv_id").distinct().join(ids, "conv_id", "left_anti")
        ids = ids.union(silent.select("conv_id", F.lit(True)))
    root = ids.select("conv_id", _root().alias("key"), F.lit(0).alias("depth"), F.lit(0).alias("length"), F.array().cast(begun.schema["above"].dataType).alias("above"), "last")
    begun = begun.union(root)

    nodes = begun.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("depth").alias("depth"), F.max("length").alias("length"), F.first("above").alias("above")
    )
    nodes = nodes.withColumn("parent", F.when(F.col("depth") > 0, F.element_at("above", -1)))
    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "key", "left").withColumn("saved", (F.col("n_convs") - 1) * F.col("length"))
    nodes = materialize(nodes, "nodes")
    n_nodes, deepest = nodes.agg(F.count("*"), F.coalesce(F.max("depth"), F.lit(0))).first()

    ends = begun.filter("last").select("key", "conv_id")
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = ends.repartition(partitions, "key").sortWithinPartitions("key", "conv_id")
    ends = ends.mapInArrow(_digest_ids, "key struct<a: bigint, b: bigint>, ends_sha256 string")
    whole = nodes.join(_subtree_totals(nodes, height, deepest), "key").join(_with_parents(nodes, n_nodes), "key", "left").join(ends, "key", "left")
    return whole.select(
        "conv_id",
        F.col("depth").cast("bigint").alias("depth"),
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
