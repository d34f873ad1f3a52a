"""Group near-duplicate documents by the similarity of their word shingles.

1. Each document's shingle set is reduced to a signature of MinHash values, 16
   bits of each.  Documents with equal sets are one *text* from here on.
2. Signatures are cut into chunks of :data:`CHUNK` values.  If two signatures
   differ in fewer than twice as many values as there are chunks, some chunk
   differs in one value at most.  So every text gets one key for each chunk and
   each value left out of it, and all pairs below that distance share a key.
   The number of chunks follows from the similarity asked for, such that a pair
   just similar enough is missed with a probability below :data:`MISS`.
3. Texts that share a key are linked to the smallest of them, never pairwise,
   and connected to clusters.
4. Within each cluster links are confirmed on the full shingle sets.  A large
   cluster is dealt to tasks in blocks of bounded size, each with the cluster's
   smallest text, and each task returns the links of a spanning forest, not all
   pairs.
5. In a large cluster most texts are connected by then.  Only those that share a
   key with a text outside their own group are compared across blocks.
6. The confirmed links are connected to the final groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import connected_components
from ledgerline.llm.words import U64, mix, random_odd, shingle_sets, slices
from ledgerline.sources import materialize

#: MinHash values in a chunk of the signature; one of them may differ.
CHUNK = 6
#: Highest chance to miss a pair that is just similar enough.
MISS = 1e-6
#: Shingles in a block of a cluster, which bounds a task's memory.
BLOCK_SHINGLES = 1_000_000
BLOCK_TEXTS = 1_000
_COLUMNS = 4096
#: Clustered texts whose keys are sent to every task to pick their texts; beyond it all texts are shuffled.
BROADCAST_TEXTS = 250_000


def chunks_needed(similarity: float, miss: float = MISS) -> int:
    """Chunks of a signature that find a pair of this similarity but for a chance of ``miss``."""
    found = sum(comb(CHUNK, k) * (1 - similarity) ** k * similarity ** (CHUNK - k) for k in (0, 1))
    n = 1
    while (1 - found) ** n > miss:
        n += 1
    return n


def signature_keys(values: np.ndarray, first: np.ndarray, chunks: int) -> np.ndarray:
    """Keys of each (not empty) set: for each chunk, one for each value left out."""
    out = np.empty((len(first) - 1, chunks * CHUNK), U64)
    seeds = random_odd(chunks * CHUNK, 31)
    scaled = np.empty_like(values)
    for i, seed in enumerate(seeds):
        np.multiply(values, seed, out=scaled)
        out[:, i] = mix(np.minimum.reduceat(scaled, first[:-1])) >> U64(48)
    weighted = out * random_odd(chunks * CHUNK, 37)
    sums = np.repeat(weighted.reshape(-1, chunks, CHUNK).sum(axis=2, dtype=U64), CHUNK, axis=1)
    return mix(sums - weighted + random_odd(chunks * CHUNK, 41))


def _sketch(shingle: int, chunks: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), shingle)
                sizes = np.diff(sets.first)
                full = np.flatnonzero(sizes)
                node, keys = np.zeros(len(sizes), U64), np.zeros((len(sizes), 0), U64)
                lengths = np.zeros(len(sizes), np.int64)
                if len(full):
                    first = np.append(sets.first[full], len(sets.values))
                    node[full] = mix(np.add.reduceat(mix(sets.values + U64(1)), first[:-1]) + sizes[full].astype(U64))
                    keys = signature_keys(sets.values, first, chunks)
                    lengths[full] = keys.shape[1]
                offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("row_key"),
                        pa.array(sizes, pa.int64()),
                        pa.array(node.view(np.int64), mask=sizes == 0),
                        pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64))),
                    ],
                    ["doc_id", "row_key", "n_shingles", "node", "keys"],
                )

    return sketch


def local_links(values: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For each set the smallest index that it is connected to by pairs of enough similarity."""
    n, sizes = len(first) - 1, np.diff(first)
    owner = np.repeat(np.arange(n), sizes)
    _, column, uses = np.unique(values, return_inverse=True, return_counts=True)
    shared = uses > 1  # a shingle of one set alone is in no intersection
    column = (np.cumsum(shared) - 1)[column[keep := shared[column]]]
    owner = owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((n, n), np.float32)
    columns = int(shared.sum())
    for low in range(0, columns, _COLUMNS):
        part = slice(*np.searchsorted(column, (low, low + _COLUMNS)))
        block = np.zeros((n, min(_COLUMNS, columns - low)), np.float32)
        block[owner[part], column[part] - low] = 1
        common += block @ block.T
    common = common.astype(np.int64)
    either = sizes[:, None] + sizes[None, :] - common
    linked = 100 * common >= percent * either
    label = np.arange(n)
    while True:
        lower = np.where(linked, label[None, :], n).min(axis=1)
        lower = np.minimum(label, lower)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _confirm(shingle: int, percent: int):
    def confirm(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes = table.column("node").to_numpy()
        values, sizes = [], []
        for batch in table.select(["text"]).to_batches():
            for part in slices(batch):
                sets = shingle_sets(part.column(0), shingle)
                values.append(sets.values)
                sizes.append(np.diff(sets.first))
        first = np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
        label = local_links(np.concatenate(values), first, percent)
        link = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": nodes[link], "b": nodes[label[link]]})

    return confirm


def _candidate_clusters(texts: DataFrame) -> DataFrame:
    """``node`` and ``cluster`` of all texts that share a key with another, directly or through others."""
    keys = texts.select("node", F.explode("keys").alias("key"))
    centres = keys.groupBy("key").agg(F.min("node").alias("centre"), F.max("node").alias("last"))
    centres = centres.filter("centre < last").select("key", "centre")
    links = connected_components(keys.join(centres, "key").filter("node != centre").select("node", "centre"))
    members = links.select("node", F.col("component").alias("cluster"))
    return members.union(members.select("cluster", "cluster").distinct())


def _blocks_needed(where: Column) -> Column:
    """Blocks of bounded size for those texts of a cluster for which ``where`` is true."""
    shingles = F.sum(F.when(where, F.col("n_shingles"))) / BLOCK_SHINGLES
    return F.ceil(F.greatest(shingles, F.count_if(where) / BLOCK_TEXTS))


def _within_blocks(members: DataFrame) -> DataFrame:
    """Deal each text of a cluster to one block, and the cluster's smallest text to all."""
    every = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    own = F.array(F.pmod(F.xxhash64("node"), F.col("blocks")))
    dealt = F.explode(F.when(F.col("node") == F.col("cluster"), every).otherwise(own))
    return members.select("row_key", "node", "cluster", dealt.alias("low")).withColumn("high", F.col("low"))


def _across_groups(members: DataFrame, sketches: DataFrame, links: DataFrame) -> DataFrame:
    """Deal the texts that share a key with a text of another group, by the links so far, to pairs of blocks.

    The largest group of a cluster is compared with the others, but not with itself.
    """
    groups = members.join(connected_components(links), "node", "left").withColumn("group", F.coalesce("component", "node"))
    # One row stands for each text, so that no other keys are shuffled.
    keys = groups.join(sketches.select("row_key", "node", "keys"), ["row_key", "node"]).select(
        "node", "cluster", "group", "row_key", "n_shingles", F.explode("keys").alias("key")
    )
    between = keys.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    apart = materialize(keys.join(between.select("key"), "key").drop("key").distinct(), "texts-between-groups")
    sizes = apart.groupBy("cluster", "group").count().groupBy("cluster")
    largest = sizes.agg(F.max_by("group", F.struct("count", "group")).alias("largest"))
    apart = apart.join(largest, "cluster").withColumn("small", F.col("group") != F.col("largest"))
    blocks = apart.groupBy("cluster").agg(
        _blocks_needed(F.col("small")).alias("few"), _blocks_needed(~F.col("small")).alias("many")
    )
    few, many, draw = F.col("few"), F.col("many"), F.xxhash64("node")
    own = F.when(F.col("small"), F.pmod(draw, few)).otherwise(few + F.pmod(draw, many))
    met = F.sequence(F.lit(0).cast("bigint"), F.when(F.col("small"), few + many).otherwise(few) - 1)
    dealt = apart.join(blocks, "cluster").withColumn("own", own).withColumn("other", F.explode(met))
    return dealt.select("row_key", "node", "cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def _confirmed_links(dealt: DataFrame, documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between texts that were dealt to the same pair of blocks."""
    # Near-duplicates are few, so their texts are picked where they are read.
    if dealt.count() <= BROADCAST_TEXTS:
        dealt = F.broadcast(dealt)
    texts = dealt.join(documents.select("row_key", "text"), "row_key")
    return texts.groupBy("cluster", "low", "high").applyInArrow(_confirm(shingle, percent), "a bigint, b bigint")


def _row_key(doc_id: str, text: str) -> Column:
    """The same for rows that agree in id and text."""
    return F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`"))


def _placed(documents: DataFrame, doc_id: str, text: str, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``row_key``, ``n_shingles``, ``node`` and ``component``, null without words."""
    slim = documents.select(
        F.col(f"`{doc_id}`").alias("doc_id"), _row_key(doc_id, text).alias("row_key"), F.col(f"`{text}`").alias("text")
    )
    id_type = slim.schema["doc_id"].dataType.simpleString()
    sketches = materialize(
        slim.mapInArrow(
            _sketch(shingle, chunks_needed(percent / 100)),
            f"doc_id {id_type}, row_key bigint, n_shingles bigint, node bigint, keys array<bigint>",
        ),
        "sketches",
    )
    # Texts with equal sets have equal keys, so any row can stand for all.
    rows = sketches.filter("node IS NOT NULL").groupBy("node")
    clusters = _candidate_clusters(rows.agg(F.first("keys").alias("keys")))
    clusters = clusters.join(rows.agg(F.min("row_key").alias("row_key"), F.min("n_shingles").alias("n_shingles")), "node")
    clusters = materialize(clusters, "clusters")
    blocks = clusters.groupBy("cluster").agg(_blocks_needed(F.lit(True)).alias("blocks"))
    members = clusters.join(blocks, "cluster")
    links = _confirmed_links(_within_blocks(members), slim, shingle, percent)
    large = members.filter("blocks > 1")
    if not large.isEmpty():
        links = materialize(links, "links")
        dealt = materialize(_across_groups(large, sketches, links), "blocks")
        links = links.union(_confirmed_links(dealt, slim, shingle, percent))
    groups = connected_components(links)
    return sketches.drop("keys").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))

def group_near_duplicates(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are separated by white space and compared without regard to the case
    of A-Z.  A set holds the distinct runs of ``shingle`` words; a document
    with fewer words has its whole word sequence as one, and one without words
    or text has an empty set and is linked with nothing.

    Returns one row per document: ``doc_id``, ``row_key`` (a hash of its id and
    text), ``n_shingles``, and ``component_id``, the smallest id that can be
    reached over links, its own included.  Documents without an id take part,
    and get a null where no member of their group has an id.
    """
    placed = _placed(documents, doc_id, text, shingle, percent)
    least = placed.filter("node IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "component", "left").select(
        "doc_id",
        "row_key",
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"),
    )


def keep_one_per_group(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents but for all near-duplicates save the one with the smallest id of each group.

    Where several texts of a group share that id, or none has one, a hash of id
    and text decides.  Of rows that agree in id and text one stays, unless they
    have no words; documents without words all stay.  Returns the documents'
    own columns.
    """
    placed = _placed(documents, doc_id, text, **options)
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"), _row_key(doc_id, text).alias("row_key"))
    texts = placed.filter("node IS NOT NULL").groupBy("component", "row_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    best = texts.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "n")).alias("best"))
    wordless = placed.filter("node IS NULL").select("row_key", F.lit(False).alias("repeated")).distinct()
    kept = materialize(best.select("best.row_key", (F.col("best.n") > 1).alias("repeated")).union(wordless), "kept")
    once = rows.join(kept.filter("NOT repeated"), "row_key")
    repeated = rows.join(kept.filter("repeated"), "row_key").dropDuplicates(["row_key"])
    return once.union(repeated).select("doc.*")
